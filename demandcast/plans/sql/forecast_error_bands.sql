-- uses: weekly_panel, latest_means, november_means
WITH errors AS (
    SELECT product_id, count(*) AS n_errors,
        quantile_cont(qty - greatest(level, 0), 0.1) AS low,
        quantile_cont(qty - greatest(level, 0), 0.9) AS high
    FROM weekly_panel JOIN november_means USING (store_id, product_id)
    WHERE week >= DATE '2022-12-05'
    GROUP BY product_id
)
SELECT store_id, product_id, greatest(level, 0) AS yhat, coalesce(n_errors, 0) AS n_errors,
    CASE WHEN yhat + low < 1e-9 THEN 0 ELSE yhat + low END AS yhat_low,
    CASE WHEN yhat + high < 1e-9 THEN 0 ELSE yhat + high END AS yhat_high
FROM latest_means LEFT JOIN errors USING (product_id)
