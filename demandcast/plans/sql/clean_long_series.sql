SELECT split_part(id, '|', 1) AS store_id,
    CASE WHEN contains(id, '|') THEN substr(id, strpos(id, '|') + 1) END AS product_id,
    ds::DATE AS day,
    CASE WHEN isfinite(y) THEN y ELSE 0 END AS qty
FROM long_series
WHERE ds IS NOT NULL AND id IS NOT NULL
