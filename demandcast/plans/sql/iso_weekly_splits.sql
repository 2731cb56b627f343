-- uses: sale_lines
WITH sums AS (
    SELECT store_id, product_id, weekofyear(day)::INTEGER AS iso_week, sum(qty) AS qty
    FROM sale_lines
    WHERE isoyear(day) = 2022
    GROUP BY ALL
)
SELECT *, CASE WHEN iso_week <= 48 THEN 'train' ELSE 'val' END AS split FROM sums
