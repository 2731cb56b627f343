-- uses: sale_lines
SELECT day, store_id, product_id, sum(qty) AS qty, count(*) AS n_lines
FROM sale_lines
WHERE loaded_at::DATE - day <= 14
GROUP BY ALL
