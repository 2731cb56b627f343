-- The last finite entry per series and forecast week.
-- uses: january
SELECT pdv AS store_id, produto AS product_id, week, arg_max(quantidade, entry_id) AS planned
FROM weekly_plans JOIN january ON semana = week
WHERE pdv IS NOT NULL AND produto IS NOT NULL AND isfinite(quantidade)
GROUP BY ALL
