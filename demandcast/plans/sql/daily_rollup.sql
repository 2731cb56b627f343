-- uses: sale_lines
SELECT day, store_id, product_id, sum(qty) AS qty FROM sale_lines GROUP BY ALL
