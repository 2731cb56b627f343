-- Smoothing is written as a weighted sum: each later demand shrinks the earlier weights by 0.9.
-- uses: weekly_panel
WITH demands AS (
    SELECT store_id, product_id, qty, row_number() OVER series AS n,
        (week - lag(week) OVER series) / 7 AS gap,
        0.9::DOUBLE ^ (count(*) OVER (PARTITION BY store_id, product_id) - n) AS kept
    FROM weekly_panel
    WHERE qty > 0
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week)
)
SELECT store_id, product_id, count(*) AS n_demands,
    sum(qty * kept * CASE WHEN n = 1 THEN 1 ELSE 0.1 END) AS demand_size,
    sum(gap * kept * CASE WHEN n = 2 THEN 1 ELSE 0.1 END) AS demand_gap,
    demand_size / demand_gap AS yhat
FROM demands
GROUP BY store_id, product_id
HAVING count(*) >= 2
