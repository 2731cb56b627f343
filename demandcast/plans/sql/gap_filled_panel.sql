-- uses: weekly_panel
WITH mondays AS (
    SELECT DATE '2021-12-27' + 7 * n::INTEGER AS week FROM range(53) AS weeks(n)
), starts AS (
    SELECT store_id, product_id, min(week) AS first_week FROM weekly_panel GROUP BY ALL
), filled AS (
    SELECT store_id, product_id, week, coalesce(p.qty, 0) AS qty, p.qty IS NOT NULL AS observed
    FROM (SELECT * FROM starts JOIN mondays ON week >= first_week)
    LEFT JOIN weekly_panel AS p USING (store_id, product_id, week)
)
SELECT *,
    ((week - max(CASE WHEN observed THEN week END) OVER series) // 7)::INTEGER AS weeks_idle,
    avg(qty) OVER (series ROWS 3 PRECEDING) AS ma4
FROM filled
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week)
