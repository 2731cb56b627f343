-- uses: moving_average_forecast, latest_plan
SELECT store_id, product_id, week, round_even(greatest(coalesce(planned, yhat), 0), 0)::BIGINT AS qty,
    CASE WHEN planned IS NULL THEN 'model' WHEN yhat IS NULL THEN 'inserted' ELSE 'updated' END AS source
FROM moving_average_forecast FULL JOIN latest_plan USING (store_id, product_id, week)
