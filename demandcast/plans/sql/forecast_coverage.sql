-- uses: usable_partner_rows
WITH known AS (
    SELECT DISTINCT id AS known_id FROM long_series WHERE contains(id, '|') AND year(ds) = 2022
), series AS (
    SELECT model, id, store_id, count(*) AS n_rows, count(DISTINCT week) AS n_weeks
    FROM usable_partner_rows
    GROUP BY ALL
)
SELECT model, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_series,
    count(DISTINCT store_id) AS n_stores, count(*) FILTER (n_weeks = 4) AS n_complete,
    (SELECT count(*) FROM known) - count(known_id) AS n_missing,
    count(*) FILTER (known_id IS NULL) AS n_unknown
FROM series LEFT JOIN known ON id = known_id
GROUP BY model
