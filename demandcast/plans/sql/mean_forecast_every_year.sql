WITH sums AS (
    SELECT isoyear(l_shipdate)::INTEGER AS iso_year, weekofyear(l_shipdate) AS iso_week,
        l_suppkey::VARCHAR AS store_id,
        regexp_replace(p_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS product_id,
        sum(l_quantity) AS total
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE l_suppkey IS NOT NULL AND p_type IS NOT NULL AND l_shipdate IS NOT NULL
        AND isfinite(l_quantity)
    GROUP BY ALL
)
SELECT iso_year, store_id, product_id, step::INTEGER AS step,
    round_even(greatest(avg(total), 0), 0)::BIGINT AS qty
FROM sums, range(1, 6) AS steps(step)
WHERE iso_week > weekofyear(make_date(iso_year, 12, 28)) - 8
GROUP BY ALL
