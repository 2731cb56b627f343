-- uses: lag_rolling_features
WITH grid AS (
    SELECT * FROM (SELECT unnest([100, 200, 300]) AS top_n),
        (SELECT unnest([DATE '2022-11-28', DATE '2022-12-26']) AS cutoff)
), lines AS (
    SELECT top_n, cutoff, store_id, product_id,
        regr_slope(qty, week - cutoff) AS per_day, regr_intercept(qty, week - cutoff) AS level
    FROM lag_rolling_features JOIN grid ON week <= cutoff
    GROUP BY top_n, cutoff, store_id, product_id
    QUALIFY count(*) >= 8 AND top_n >= row_number() OVER (
        PARTITION BY top_n, cutoff ORDER BY sum(qty) DESC, store_id, product_id
    )
), errors AS (
    SELECT top_n, cutoff, sum(abs(qty)) AS abs_qty,
        sum(abs(qty - coalesce(level + per_day * (week - cutoff), ma4))) AS abs_error
    FROM (SELECT * FROM lag_rolling_features, grid WHERE week >= DATE '2022-12-05')
    LEFT JOIN lines USING (top_n, cutoff, store_id, product_id)
    GROUP BY top_n, cutoff
)
SELECT top_n, cutoff, coalesce(max(abs_error), 0) / coalesce(nullif(max(abs_qty), 0), 1) AS wmape,
    count(store_id) AS n_series, count(DISTINCT store_id) AS n_stores
FROM grid LEFT JOIN errors USING (top_n, cutoff) LEFT JOIN lines USING (top_n, cutoff)
GROUP BY top_n, cutoff
