-- uses: lag_rolling_features, holdout_splits
SELECT unnest(['lastweek', 'seasonal4', 'ma4', 'ma8']) AS model,
    store_id, product_id, week, split, f.qty,
    unnest([coalesce(lag1, 0), coalesce(lag4, 0), coalesce(prior_ma4, 0), coalesce(prior_ma8, 0)]) AS yhat
FROM lag_rolling_features AS f JOIN holdout_splits USING (store_id, product_id, week)
WHERE split <> 'train'
