-- uses: weekly_panel
WITH RECURSIVE fit AS (
    SELECT 0 AS iteration, store_id, product_id, avg(qty) AS base,
        sum(if(week >= DATE '2022-12-05', qty, 0)) / 4 AS target, avg(qty) AS yhat
    FROM weekly_panel
    WHERE qty > 0 AND week >= DATE '2022-11-07'
    GROUP BY store_id, product_id
    UNION ALL
    SELECT iteration + 1, store_id, product_id, base, target,
        coalesce(scaled * sum(target) OVER product / nullif(sum(scaled) OVER product, 0), 0)
    FROM (
        SELECT *, coalesce(yhat * sum(target) OVER store / nullif(sum(yhat) OVER store, 0), 0) AS scaled
        FROM fit
        WHERE iteration < 10
        WINDOW store AS (PARTITION BY store_id)
    )
    WINDOW product AS (PARTITION BY product_id)
)
SELECT store_id, product_id, base, yhat FROM fit WHERE iteration = 10
