-- uses: lag_rolling_features, holdout_splits
WITH predictions AS (
    SELECT split, f.qty, unnest(['lastweek', 'seasonal4', 'ma4', 'ma8']) AS model,
        unnest([lag1, lag4, ma4, ma8]) AS yhat
    FROM lag_rolling_features AS f JOIN holdout_splits USING (store_id, product_id, week)
), cases AS (
    SELECT * FROM (SELECT unnest(['lastweek', 'seasonal4', 'ma4', 'ma8']) AS model),
        (SELECT unnest(['val8', 'val4']) AS split)
)
SELECT model, split, count(qty) AS n_rows,
    sum(abs(qty - coalesce(yhat, 0))) / nullif(sum(abs(qty)), 0) AS wmape
FROM cases LEFT JOIN predictions USING (model, split)
GROUP BY model, split
