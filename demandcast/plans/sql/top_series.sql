-- uses: holdout_splits
WITH volumes AS (
    SELECT store_id, product_id, sum(qty) FILTER (split = 'train') AS volume, count(*) AS n_rows
    FROM holdout_splits
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY volume DESC, store_id, product_id)::INTEGER AS rank,
    *, n_rows >= 8 AS eligible
FROM volumes
WHERE volume IS NOT NULL
QUALIFY rank <= 200
