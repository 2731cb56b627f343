-- uses: usable_partner_rows, weekly_sums
WITH forecasts AS (
    SELECT [model] AS maker, week, store_id, product_id, greatest(avg(y_pred), 0) AS yhat
    FROM usable_partner_rows
    GROUP BY ALL
), actuals AS (
    SELECT maker, week, store_id, product_id, qty
    FROM (SELECT DISTINCT maker, week FROM forecasts) JOIN weekly_sums USING (week)
)
SELECT maker[1] AS model, week, count(yhat) AS n_forecasts, count(yhat + qty) AS n_matched,
    sum(abs(qty - coalesce(yhat, 0))) / nullif(sum(abs(qty)), 0) AS wmape,
    sum(abs(qty - yhat)) / nullif(sum(abs(qty)) FILTER (yhat IS NOT NULL), 0) AS wmape_matched
FROM forecasts FULL JOIN actuals USING (maker, week, store_id, product_id)
GROUP BY 1, 2
