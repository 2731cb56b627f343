-- uses: weekly_panel
WITH series AS (
    SELECT store_id, product_id, count(*) AS n_weeks,
        (max(week) - min(week)) / 7 / nullif(count(*) - 1, 0) AS mean_gap,
        CASE WHEN count(*) > 1 THEN var_pop(qty) / avg(qty) ^ 2 END AS cv2
    FROM weekly_panel
    WHERE qty > 0
    GROUP BY store_id, product_id
)
SELECT *,
    CASE WHEN n_weeks = 1 THEN 'single'
        WHEN round(mean_gap, 9) < 1.32 AND round(cv2, 9) < 0.49 THEN 'smooth'
        WHEN round(mean_gap, 9) < 1.32 THEN 'erratic'
        WHEN round(cv2, 9) < 0.49 THEN 'intermittent'
        ELSE 'lumpy' END AS pattern
FROM series
