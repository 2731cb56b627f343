-- uses: clean_long_series
SELECT date_trunc('week', day)::DATE AS week, store_id, product_id, sum(qty) AS qty
FROM clean_long_series
WHERE year(day) = 2022 AND product_id IS NOT NULL
GROUP BY ALL
