-- uses: weekly_panel
SELECT store_id, product_id, week, qty,
    lag(qty, 1) OVER series AS lag1,
    lag(qty, 4) OVER series AS lag4,
    avg(qty) OVER (series ROWS 3 PRECEDING) AS ma4,
    avg(qty) OVER (series ROWS 7 PRECEDING) AS ma8,
    avg(qty) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prior_ma4,
    avg(qty) OVER (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS prior_ma8
FROM weekly_panel
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week)
