-- uses: weekly_panel
WITH placed AS (SELECT *, dense_rank() OVER (ORDER BY week DESC) AS from_end FROM weekly_panel)
SELECT week, store_id, product_id, qty,
    CASE WHEN year(week) <> 2022 OR from_end > 8 THEN 'train'
        WHEN from_end > 4 THEN 'val8' ELSE 'val4' END AS split
FROM placed
