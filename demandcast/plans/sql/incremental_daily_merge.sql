-- uses: sale_lines
SELECT day, store_id, product_id, sum(qty) AS qty, count(*) AS n_lines, max(loaded_at) AS last_loaded_at
FROM sale_lines
GROUP BY ALL
