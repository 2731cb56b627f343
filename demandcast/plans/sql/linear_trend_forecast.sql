-- uses: weekly_panel, january
WITH lines AS (
    SELECT store_id, product_id, count(*) AS n_rows,
        regr_slope(qty, (week - DATE '2022-12-26') / 7) AS per_week,
        regr_intercept(qty, (week - DATE '2022-12-26') / 7) AS level
    FROM weekly_panel
    GROUP BY store_id, product_id
    HAVING count(*) >= 8
)
SELECT store_id, product_id, week, n_rows,
    if(abs(per_week) < 1e-9, 0, per_week) AS slope,
    if(abs(level + per_week * step) < 1e-9, 0, level + per_week * step) AS yhat
FROM lines, january
