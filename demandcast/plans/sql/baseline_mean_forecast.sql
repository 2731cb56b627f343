-- uses: iso_weekly_splits
SELECT step::INTEGER AS semana, store_id AS pdv, product_id AS produto,
    round_even(greatest(avg(qty), 0), 0)::BIGINT AS quantidade
FROM iso_weekly_splits, range(1, 6) AS steps(step)
WHERE iso_week >= 45
GROUP BY ALL
