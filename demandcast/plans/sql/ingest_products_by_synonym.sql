SELECT sku::VARCHAR AS product_id, departamento AS category
FROM raw_skus
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_no) = 1
