-- The outside models' rows that name a series, a forecast week and a finite prediction.
-- uses: january
SELECT model, id, step, week, y_pred,
    split_part(id, '|', 1) AS store_id, substr(id, strpos(id, '|') + 1) AS product_id
FROM partner_forecasts JOIN january ON left(dt, 10) = week::VARCHAR
WHERE contains(id, '|') AND isfinite(y_pred) AND substr(dt, 11, 1) IN ('', ' ', 'T')
