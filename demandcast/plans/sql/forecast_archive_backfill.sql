-- uses: sale_lines
WITH runs AS (
    SELECT DATE '2022-01-03' + 7 * number::INTEGER AS run_date FROM range(56) AS numbers(number)
), forecasts AS (
    SELECT run_date, store_id, product_id, count(DISTINCT week)::INTEGER AS n_weeks,
        round_even(greatest(sum(qty) / count(DISTINCT week), 0), 0)::BIGINT AS units
    FROM runs JOIN sale_lines
        ON day BETWEEN run_date - 56 AND run_date - 1 AND loaded_at::DATE <= run_date
    GROUP BY ALL
), actuals AS (
    SELECT week AS run_date, store_id, product_id, sum(qty) AS qty FROM sale_lines GROUP BY ALL
)
SELECT forecasts.*, coalesce(qty, 0) AS actual_qty
FROM forecasts LEFT JOIN actuals USING (run_date, store_id, product_id)
