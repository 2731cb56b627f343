-- uses: sale_lines, ingest_stores
WITH stores AS (
    SELECT store_id, store_category FROM ingest_stores
    WHERE store_id IS NOT NULL AND store_category IS NOT NULL
), recent AS (
    SELECT * FROM sale_lines JOIN stores USING (store_id)
    WHERE day BETWEEN DATE '2022-11-07' AND DATE '2022-12-31'
), peers AS (
    SELECT store_category, count(DISTINCT store_id) AS n_peers FROM recent GROUP BY ALL
), totals AS (
    SELECT store_category, product_id, sum(qty) AS total FROM recent GROUP BY ALL
)
SELECT store_id, product_id, store_category, n_peers, total / (8 * n_peers) AS yhat
FROM stores JOIN peers USING (store_category) JOIN totals USING (store_category)
WHERE total > 0 AND store_id NOT IN (SELECT store_id FROM sale_lines WHERE year(day) = 2022)
