-- uses: sale_lines
SELECT count(*) AS n_lines, count(DISTINCT (day, store_id, product_id)) AS n_daily_rows,
    n_lines - n_daily_rows AS n_removed, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT store_id) AS n_stores, count(DISTINCT product_id) AS n_products
FROM sale_lines
