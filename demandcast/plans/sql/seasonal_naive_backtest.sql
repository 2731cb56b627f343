-- uses: weekly_sums
WITH numbered AS (
    SELECT store_id, product_id, isoyear(week) AS iso_year, weekofyear(week)::INTEGER AS iso_week, qty
    FROM weekly_sums
)
SELECT store_id, product_id, iso_week, actual.qty, coalesce(earlier.qty, 0) AS yhat,
    earlier.qty IS NOT NULL AS has_history
FROM (SELECT * FROM numbered WHERE iso_year = 2022) AS actual
LEFT JOIN (SELECT * FROM numbered WHERE iso_year = 2021) AS earlier
    USING (store_id, product_id, iso_week)
