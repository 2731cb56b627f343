-- uses: sale_lines
SELECT weekofyear(day)::INTEGER AS iso_week, count(*) AS n_lines,
    count(DISTINCT store_id) AS n_stores, count(DISTINCT product_id) AS n_products
FROM sale_lines
WHERE year(day) = 2022
GROUP BY ALL
