-- uses: weekly_sums, latest_plan, january
SELECT week, count(*) AS n_series, count(planned) AS n_planned,
    sum(abs(qty - greatest(coalesce(planned, 0), 0))) / nullif(sum(abs(qty)), 0) AS wmape
FROM weekly_sums JOIN january USING (week) LEFT JOIN latest_plan USING (store_id, product_id, week)
GROUP BY week
