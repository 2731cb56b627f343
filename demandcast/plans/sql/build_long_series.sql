-- uses: daily_rollup
SELECT day AS ds, store_id || '|' || product_id AS id, qty AS y
FROM daily_rollup
WHERE NOT contains(store_id, '|')
