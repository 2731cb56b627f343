-- uses: store_records
SELECT *, count(*) OVER (PARTITION BY store_id) AS n_records
FROM store_records
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY row_no) = 1
