SELECT regexp_replace(produto, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS product_id,
    categoria AS category
FROM raw_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
