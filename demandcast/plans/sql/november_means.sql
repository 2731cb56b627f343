-- The mean of each series' four latest panel rows before December, if it has any.
-- uses: lag_rolling_features
SELECT store_id, product_id, arg_max(ma4, week) AS level
FROM lag_rolling_features
WHERE week <= DATE '2022-11-28'
GROUP BY ALL
