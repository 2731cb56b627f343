-- uses: weekly_sums, january
WITH actuals AS (
    SELECT week, store_id, product_id, qty FROM weekly_sums JOIN january USING (week)
), files AS (
    SELECT DISTINCT file_id FROM submission_lines
), forecasts AS (
    SELECT file_id, week, fields[2] AS store_id, fields[3] AS product_id,
        arg_min(fields[4], line_id)::DOUBLE AS yhat
    FROM (SELECT *, string_split(line_text, ';') AS fields FROM submission_lines)
    JOIN january ON fields[1] = week::VARCHAR
    WHERE len(fields) = 4 AND regexp_full_match(fields[4], '[0-9]{1,9}')
    GROUP BY ALL
), scores AS (
    SELECT file_id, count(yhat) AS n_forecasts, count(yhat + qty) AS n_matched,
        sum(abs(qty - coalesce(yhat, 0))) / nullif(sum(abs(qty)), 0) AS wmape
    FROM (SELECT * FROM files, actuals) FULL JOIN forecasts USING (file_id, week, store_id, product_id)
    GROUP BY 1
)
SELECT file_id, coalesce(n_forecasts, 0) AS n_forecasts, coalesce(n_matched, 0) AS n_matched, wmape,
    rank() OVER (ORDER BY wmape)::INTEGER AS rank
FROM files LEFT JOIN scores USING (file_id)
