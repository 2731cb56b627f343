-- uses: evaluate_fixed_origin, iso_weekly_splits
WITH chosen AS (
    SELECT model, wmape, if(model = 'mean_last_4', 49, 45) AS first_week
    FROM evaluate_fixed_origin
    WHERE model <> 'naive_seasonal'
    ORDER BY round(wmape, 9), model DESC
    LIMIT 1
)
SELECT step::INTEGER AS semana, store_id AS pdv, product_id AS produto,
    round_even(greatest(avg(qty), 0), 0)::BIGINT AS quantidade, model, wmape
FROM iso_weekly_splits JOIN chosen ON iso_week >= first_week, range(1, 6) AS steps(step)
GROUP BY ALL
