-- uses: weekly_panel
SELECT (isodow(week) - 1)::INTEGER AS weekday, count(*) AS n_rows,
    (SELECT count(DISTINCT (store_id, product_id)) FROM weekly_panel) AS n_series,
    (SELECT min(week) FROM weekly_panel) AS first_week,
    (SELECT max(week) FROM weekly_panel) AS last_week
FROM weekly_panel
GROUP BY 1
