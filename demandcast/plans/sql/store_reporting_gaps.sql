-- uses: sale_lines
WITH active AS (
    SELECT store_id, week, lead(week) OVER (PARTITION BY store_id ORDER BY week) AS next_week
    FROM (SELECT DISTINCT store_id, week FROM sale_lines WHERE year(day) = 2022)
)
SELECT store_id, week + 7 AS first_week, next_week - 7 AS last_week,
    ((next_week - week) // 7 - 1)::INTEGER AS n_weeks
FROM active
WHERE next_week - week > 7
