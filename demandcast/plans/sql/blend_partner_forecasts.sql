-- uses: usable_partner_rows, weekly_sums
WITH forecasts AS (
    SELECT model, week, store_id, product_id, greatest(avg(y_pred), 0) AS forecast
    FROM usable_partner_rows
    GROUP BY ALL
), judged AS (
    SELECT *, avg(abs(coalesce(qty, 0) - forecast)) OVER (
        PARTITION BY model ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS past_error
    FROM forecasts LEFT JOIN weekly_sums USING (week, store_id, product_id)
)
SELECT store_id, product_id, week, count(*)::INTEGER AS n_models,
    CASE WHEN min(coalesce(past_error, 0)) = 0 THEN avg(forecast)
        ELSE sum(forecast / past_error) / sum(1 / past_error) END AS yhat
FROM judged
GROUP BY ALL
