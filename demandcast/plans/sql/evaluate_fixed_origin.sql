-- uses: wmape_by_series
SELECT model, sum(abs_error) / nullif(sum(abs_qty), 0) AS wmape, count(s.wmape) AS n_series,
    quantile_cont(s.wmape, 0.5) AS p50, quantile_cont(s.wmape, 0.9) AS p90
FROM (VALUES ('mean_last_4'), ('mean_last_8'), ('naive_seasonal')) AS models(model)
LEFT JOIN wmape_by_series AS s USING (model)
GROUP BY model
