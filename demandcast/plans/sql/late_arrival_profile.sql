-- uses: sale_lines
SELECT week, count(*) AS n_lines, count(*) FILTER (loaded_at::DATE - week > 7) AS n_late,
    sum(qty) AS qty, coalesce(sum(qty) FILTER (loaded_at::DATE - week > 7), 0) AS late_qty,
    max(loaded_at::DATE - day)::INTEGER AS max_delay_days
FROM sale_lines
GROUP BY week
