-- uses: store_records
SELECT store_id, store_category, premise, zipcode
FROM store_records
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY row_no) = 1
