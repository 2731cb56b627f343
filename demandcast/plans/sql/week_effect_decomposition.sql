-- uses: weekly_panel
WITH RECURSIVE fit AS (
    SELECT 0 AS iteration, store_id, product_id, week, qty, 1::DOUBLE AS factor
    FROM weekly_panel
    WHERE qty > 0
    UNION ALL
    SELECT iteration + 1, store_id, product_id, week, qty,
        sum(qty) OVER (PARTITION BY week) / sum(level) OVER (PARTITION BY week)
    FROM (
        SELECT *, sum(qty) OVER series / sum(factor) OVER series AS level
        FROM fit
        WHERE iteration < 10
        WINDOW series AS (PARTITION BY store_id, product_id)
    )
)
SELECT week, count(*) AS n_series, max(factor) / avg(max(factor)) OVER () AS factor
FROM fit
WHERE iteration = 10
GROUP BY week
