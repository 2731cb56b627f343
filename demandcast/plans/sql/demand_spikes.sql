-- uses: weekly_panel
WITH centred AS (
    SELECT store_id, product_id, week, qty, median(qty) OVER series AS median_qty
    FROM weekly_panel
    WINDOW series AS (PARTITION BY store_id, product_id)
    QUALIFY count(*) OVER series >= 8
), spread AS (
    SELECT *, median(abs(qty - median_qty)) OVER (PARTITION BY store_id, product_id) AS mad
    FROM centred
)
SELECT *, 0.6745 * (qty - median_qty) / mad AS score FROM spread WHERE mad > 0 AND abs(score) > 3.5
