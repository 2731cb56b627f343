-- The long table summed per series and Monday week, over all years.
-- uses: clean_long_series
SELECT date_trunc('week', day)::DATE AS week, store_id, product_id, sum(qty) AS qty, count(*) AS n_rows
FROM clean_long_series
WHERE product_id IS NOT NULL
GROUP BY ALL
