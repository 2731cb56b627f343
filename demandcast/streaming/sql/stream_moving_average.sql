-- uses: sale_lines
WITH recent AS (
    SELECT store_id, product_id, week, sum(qty) AS qty
    FROM sale_lines
    WHERE year(day) = 2022
    GROUP BY store_id, product_id, week
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY week DESC) <= 4
)
SELECT store_id, product_id, max(week) AS last_week, count(*)::INTEGER AS n_weeks, avg(qty) AS ma4,
    round_even(greatest(avg(qty), 0), 0)::BIGINT AS units
FROM recent
GROUP BY store_id, product_id
