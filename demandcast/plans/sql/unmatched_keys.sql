-- uses: sale_lines, ingest_stores, ingest_products
WITH sold AS (
    SELECT 'store' AS dimension, store_id AS id, count(*) AS n_lines, sum(qty) AS qty
    FROM sale_lines GROUP BY store_id
    UNION ALL
    SELECT 'product', product_id, count(*), sum(qty) FROM sale_lines GROUP BY product_id
), registered AS (
    SELECT 'store' AS dimension, store_id AS id FROM ingest_stores WHERE store_id IS NOT NULL
    UNION ALL
    SELECT 'product', product_id FROM ingest_products WHERE product_id IS NOT NULL
)
SELECT dimension, id, 'unregistered' AS status, n_lines, qty
FROM sold ANTI JOIN registered USING (dimension, id)
UNION ALL
SELECT dimension, id, 'unsold', 0, 0 FROM registered ANTI JOIN sold USING (dimension, id)
