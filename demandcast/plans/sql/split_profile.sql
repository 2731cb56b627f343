-- uses: holdout_splits
SELECT split, count(*) AS n_rows, count(DISTINCT week) AS n_weeks,
    min(week) AS first_week, max(week) AS last_week
FROM holdout_splits
GROUP BY ALL
