WITH lines AS (
    SELECT file_id, line_text, line_id > min(line_id) OVER (PARTITION BY file_id) AS is_data,
        len(string_split(coalesce(line_text, ''), ';')) AS n_fields,
        string_split(coalesce(line_text, '') || ';;;', ';')[1:4] AS fields
    FROM submission_lines
), checks AS (
    SELECT file_id, count(*) FILTER (is_data) AS n_rows,
        bool_and(
            if(is_data, n_fields = 4, line_text IS NOT DISTINCT FROM 'Semana;PDV;Produto;Quantidade')
        ) AS schema_ok,
        bool_and(NOT is_data OR NOT list_contains(fields, '')) AS no_nulls,
        bool_and(NOT is_data OR regexp_full_match(fields[4], '[0-9]+')) AS units_ok,
        list_sort(list(DISTINCT fields[1]) FILTER (is_data))
            IS NOT DISTINCT FROM ['2023-01-02', '2023-01-09', '2023-01-16', '2023-01-23'] AS weeks_ok,
        bool_and(
            NOT is_data OR regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
            AND isodow(TRY_CAST(fields[1] AS DATE)) IS NOT DISTINCT FROM 1
        ) AS mondays_only
    FROM lines
    GROUP BY file_id
)
SELECT *, schema_ok AND no_nulls AND units_ok AND weeks_ok AND mondays_only AS passed FROM checks
