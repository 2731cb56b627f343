-- uses: lag_rolling_features
WITH cutoffs AS (
    SELECT DATE '2022-03-21' + 28 * n::INTEGER AS cutoff FROM range(10) AS origins(n)
), levels AS (
    SELECT store_id, product_id, cutoff, arg_max([qty, ma4, ma8], week) AS means
    FROM lag_rolling_features JOIN cutoffs ON week <= cutoff
    GROUP BY ALL
), scored AS (
    SELECT cutoff, ((week - cutoff) // 7)::INTEGER AS step, qty,
        unnest(['lastweek', 'ma4', 'ma8']) AS model, unnest(coalesce(means, [0, 0, 0])) AS level
    FROM lag_rolling_features JOIN cutoffs ON week - cutoff BETWEEN 7 AND 28
    LEFT JOIN levels USING (store_id, product_id, cutoff)
)
SELECT model, cutoff, step, count(*) AS n_rows,
    sum(abs(qty - greatest(level, 0))) / nullif(sum(abs(qty)), 0) AS wmape
FROM scored
GROUP BY model, cutoff, step
