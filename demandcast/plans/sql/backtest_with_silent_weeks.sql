-- uses: weekly_panel, november_means
WITH series AS (
    SELECT store_id, product_id,
        sum(if(week BETWEEN DATE '2022-11-07' AND DATE '2022-11-28', qty, 0)) / 4 AS calendar4
    FROM weekly_panel
    GROUP BY store_id, product_id
), predictions AS (
    SELECT store_id, product_id, DATE '2022-12-05' + 7 * n::INTEGER AS week,
        unnest(['ma4', 'calendar4']) AS model, unnest([coalesce(level, 0), calendar4]) AS yhat
    FROM series LEFT JOIN november_means USING (store_id, product_id), range(4) AS weeks(n)
), scored AS (
    SELECT model, yhat, unnest(['observed', 'all_weeks']) AS basis,
        unnest([qty, coalesce(qty, 0)]) AS actual
    FROM predictions LEFT JOIN weekly_panel USING (store_id, product_id, week)
), cases AS (
    SELECT * FROM (SELECT unnest(['ma4', 'calendar4']) AS model),
        (SELECT unnest(['observed', 'all_weeks']) AS basis)
)
SELECT model, basis, count(actual) AS n_rows,
    sum(abs(actual - greatest(yhat, 0))) / nullif(sum(abs(actual)), 0) AS wmape
FROM cases LEFT JOIN scored USING (model, basis)
GROUP BY model, basis
