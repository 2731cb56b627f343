-- uses: weekly_panel
WITH neighbours AS (
    SELECT week, qty, lag(week) OVER series AS earlier, lead(week) OVER series AS later
    FROM weekly_panel
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week)
)
SELECT week, count(*) AS n_active,
    count(*) FILTER (earlier IS NULL) AS n_new,
    count(*) FILTER (earlier = week - 7) AS n_continuing,
    count(*) FILTER (earlier < week - 7) AS n_returning,
    count(*) FILTER (later IS NULL) AS n_last,
    coalesce(sum(qty) FILTER (earlier IS NULL), 0) AS new_qty
FROM neighbours
GROUP BY week
