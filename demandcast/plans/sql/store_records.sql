-- Every row of the store register with its trimmed id.
SELECT regexp_replace(pdv, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS store_id,
    row_no, categoria_pdv AS store_category, premise, zipcode
FROM raw_stores
