-- uses: weekly_panel
WITH RECURSIVE series AS (
    SELECT store_id, product_id, list(qty ORDER BY week) AS history FROM weekly_panel GROUP BY ALL
), run AS (
    SELECT store_id, product_id, history, 1::BIGINT AS n_rows, tenths / 10 AS alpha,
        history[1] AS level, 0::DOUBLE AS sse
    FROM series, range(1, 10) AS weights(tenths)
    UNION ALL
    SELECT store_id, product_id, history, n_rows + 1, alpha,
        level + alpha * (history[n_rows + 1] - level), sse + (history[n_rows + 1] - level) ^ 2
    FROM run
    WHERE n_rows < len(history)
), finished AS (
    SELECT *, min(sse) OVER (PARTITION BY store_id, product_id) AS lowest
    FROM run
    WHERE n_rows = len(history)
)
SELECT store_id, product_id, n_rows, alpha, sse, CASE WHEN level < 1e-9 THEN 0 ELSE level END AS yhat
FROM finished
WHERE sse - lowest <= 1e-9 * (1 + lowest)
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY alpha) = 1
