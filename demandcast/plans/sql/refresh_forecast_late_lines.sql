-- uses: sale_lines
WITH sums AS (
    SELECT store_id, product_id, sum(qty) AS in_all,
        sum(qty) FILTER (loaded_at < TIMESTAMP '2023-01-03') AS on_time
    FROM sale_lines
    WHERE day BETWEEN DATE '2022-11-07' AND DATE '2023-01-01'
    GROUP BY store_id, product_id, week
), editions AS (
    SELECT store_id, product_id,
        CASE WHEN count(on_time) > 0 THEN round_even(greatest(avg(on_time), 0), 0)::BIGINT END AS old_qty,
        round_even(greatest(avg(in_all), 0), 0)::BIGINT AS new_qty
    FROM sums
    GROUP BY store_id, product_id
)
SELECT *,
    CASE WHEN old_qty IS NULL THEN 'inserted' WHEN old_qty <> new_qty THEN 'updated'
        ELSE 'unchanged' END AS action
FROM editions
