-- uses: sale_lines, ingest_stores, ingest_products
SELECT week, store_category, category, sum(qty) AS qty, count(*) AS n_lines,
    count(DISTINCT store_id) AS n_stores, count(DISTINCT (store_id, product_id)) AS n_series
FROM sale_lines
LEFT JOIN ingest_stores USING (store_id)
LEFT JOIN ingest_products USING (product_id)
WHERE year(day) = 2022
GROUP BY ALL
