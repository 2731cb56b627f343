-- uses: weekly_panel
WITH ranked AS (
    SELECT *, row_number() OVER largest AS rank, sum(volume) OVER largest AS covered,
        sum(volume) OVER () AS total
    FROM (SELECT store_id, product_id, sum(qty) AS volume FROM weekly_panel GROUP BY ALL)
    WHERE volume > 0
    WINDOW largest AS (ORDER BY volume DESC, store_id, product_id)
)
SELECT store_id, product_id, volume, rank, covered / total AS cum_share,
    CASE WHEN (covered - volume) * 100 < total * 80 THEN 'A'
        WHEN (covered - volume) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc
FROM ranked
