-- uses: weekly_sums, ingest_products, january
WITH sums AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY week DESC) AS from_end
    FROM weekly_sums LEFT JOIN ingest_products USING (product_id)
    WHERE week <= DATE '2022-12-26'
), levels AS (
    SELECT store_id, product_id, category, greatest(avg(qty), 0) AS level
    FROM sums WHERE from_end <= 4 GROUP BY ALL
), seasons AS (
    SELECT category, january.week, sum(qty) FILTER (sums.week = january.week - 364) AS total,
        sum(qty) FILTER (sums.week BETWEEN DATE '2021-12-06' AND DATE '2021-12-27') / 4 AS usual
    FROM sums, january
    GROUP BY category, january.week
)
SELECT store_id, product_id, week, levels.category, level,
    CASE WHEN total > 0 AND usual > 0 THEN total / usual ELSE 1 END AS factor, level * factor AS yhat
FROM levels JOIN seasons ON levels.category IS NOT DISTINCT FROM seasons.category
