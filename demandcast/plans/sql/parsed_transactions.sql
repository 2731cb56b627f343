-- Every raw sale line beside its four values as read; null where one is unreadable.
WITH trimmed AS (
    SELECT *,
        regexp_replace(internal_store_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS store_id,
        regexp_replace(internal_product_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS product_id,
        regexp_replace(transaction_date, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS day_text,
        regexp_replace(quantity, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS qty_text
    FROM raw_transactions
)
SELECT *,
    CASE WHEN regexp_full_match(day_text, '(?s)\d{4}-\d\d-\d\d([ T].*)?') AND day_text >= '0001'
        THEN TRY_CAST(left(day_text, 10) AS DATE) END AS day,
    CASE WHEN regexp_full_match(qty_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(qty_text AS DOUBLE)) THEN TRY_CAST(qty_text AS DOUBLE) END AS qty
FROM trimmed
