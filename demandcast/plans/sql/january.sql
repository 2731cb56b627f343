-- The four weeks that are forecast.
SELECT step::INTEGER AS step, DATE '2022-12-26' + 7 * step::INTEGER AS week
FROM range(1, 5) AS steps(step)
