-- uses: latest_means, january
SELECT store_id, product_id, week, step, last_week, greatest(level, 0) AS yhat
FROM latest_means, january
