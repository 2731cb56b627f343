-- uses: sale_lines
SELECT store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY volume DESC, product_id)::INTEGER AS rank,
    product_id, volume, volume / sum(volume) OVER (PARTITION BY store_id) AS share
FROM (
    SELECT store_id, product_id, sum(qty) AS volume FROM sale_lines WHERE year(day) = 2022 GROUP BY ALL
)
WHERE volume > 0
QUALIFY rank <= 10
