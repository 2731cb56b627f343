-- uses: fixed_origin_predictions
SELECT model, store_id, product_id, count(*) AS n_weeks, sum(abs(qty - yhat)) AS abs_error,
    sum(abs(qty)) AS abs_qty, abs_error / nullif(abs_qty, 0) AS wmape
FROM fixed_origin_predictions
GROUP BY model, store_id, product_id
