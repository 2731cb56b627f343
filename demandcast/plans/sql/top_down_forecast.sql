-- uses: weekly_panel
WITH products AS (
    SELECT product_id,
        round_even(greatest(sum(if(week >= DATE '2022-12-05', qty, 0)) / 4, 0), 0)::BIGINT AS product_qty
    FROM weekly_panel
    GROUP BY product_id
), weights AS (
    SELECT store_id, product_id, sum(qty) AS weight
    FROM weekly_panel WHERE week >= DATE '2022-11-07' GROUP BY ALL
), quotas AS (
    SELECT *, product_qty * weight / sum(weight) OVER (PARTITION BY product_id) AS quota
    FROM weights JOIN products USING (product_id)
    WHERE weight > 0
), ranked AS (
    SELECT *, product_qty - sum(floor(quota)) OVER (PARTITION BY product_id) AS spare,
        row_number() OVER (
            PARTITION BY product_id ORDER BY round(quota - floor(quota), 9) DESC, store_id
        ) AS rank
    FROM quotas
)
SELECT store_id, product_id, weight, product_qty,
    floor(quota)::BIGINT + (rank <= spare)::BIGINT AS store_qty
FROM ranked
