-- The mean of each series' four latest panel rows.
-- uses: lag_rolling_features
SELECT store_id, product_id, max(week) AS last_week, arg_max(ma4, week) AS level
FROM lag_rolling_features
GROUP BY ALL
