-- The sums of ISO weeks 49 to 52 with what each fixed-origin baseline predicts for them.
-- uses: iso_weekly_splits
WITH models(model, first_week) AS (
    VALUES ('mean_last_4', 45), ('mean_last_8', 41), ('naive_seasonal', 49)
), levels AS (
    SELECT model, store_id, product_id, avg(qty) AS level
    FROM iso_weekly_splits JOIN models ON iso_week BETWEEN first_week AND 48
    GROUP BY ALL
)
SELECT model, store_id, product_id, qty, greatest(coalesce(level, 0), 0) AS yhat
FROM (SELECT * FROM iso_weekly_splits, models WHERE split = 'val')
LEFT JOIN levels USING (model, store_id, product_id)
