-- uses: fixed_origin_predictions, ingest_stores, ingest_products
SELECT ['both', 'store', 'product', 'all'][grouping(store_category, category) + 1] AS level,
    store_category, category, count(*) AS n_rows, sum(p.qty) AS qty, sum(p.yhat) AS yhat,
    sum(abs(p.qty - p.yhat)) / nullif(sum(abs(p.qty)), 0) AS wmape
FROM fixed_origin_predictions AS p
LEFT JOIN ingest_stores USING (store_id)
LEFT JOIN ingest_products USING (product_id)
WHERE model = 'mean_last_4'
GROUP BY CUBE (store_category, category)
HAVING count(*) > 0
