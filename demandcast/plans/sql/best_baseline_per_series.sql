-- uses: baseline_predictions_leak_free
WITH errors AS (
    SELECT store_id, product_id, model,
        sum(abs(qty - yhat)) FILTER (split = 'val8') AS val8_error,
        sum(abs(qty - yhat)) FILTER (split = 'val4') AS val4_error
    FROM baseline_predictions_leak_free
    GROUP BY store_id, product_id, model
)
SELECT * FROM errors
WHERE val8_error IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id
    ORDER BY round(val8_error, 6), list_position(['ma4', 'ma8', 'lastweek', 'seasonal4'], model)
) = 1
