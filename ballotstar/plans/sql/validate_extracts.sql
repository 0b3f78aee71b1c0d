-- uses: headed_responses, bound_records
WITH declared AS (
    SELECT source_name, list(column_name) AS known
    FROM (
        SELECT 'votos' AS source_name, column_name FROM (DESCRIBE votes)
        UNION ALL
        SELECT 'candidatos', column_name FROM (DESCRIBE candidates)
        UNION ALL
        SELECT 'legendas', column_name FROM (DESCRIBE coalitions)
    )
    GROUP BY ALL
), checked AS (
    SELECT
        extract_id,
        count(bad) AS records,
        count(*) FILTER (bad) AS bad_records,
        count(*) FILTER (short AND NOT bad) AS short_records,
        any_value([x FOR x IN known IF x NOT IN header AND x NOT LIKE '%_geracao']) AS missing,
        any_value(list_distinct([x FOR x IN header IF x NOT IN known])) AS unknown
    FROM headed_responses
    JOIN declared USING (source_name)
    LEFT JOIN bound_records USING (extract_id)
    WHERE usable
    GROUP BY extract_id
)
SELECT
    extract_id,
    source_name,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN NOT usable THEN 'no_header'
        WHEN records = 0 THEN 'no_rows'
        ELSE 'ok'
    END AS status,
    records,
    bad_records,
    short_records,
    if(usable, coalesce(array_to_string(list_sort(missing), ','), ''), NULL) AS missing_columns,
    if(usable, coalesce(array_to_string(list_sort(unknown), ','), ''), NULL) AS unknown_columns
FROM headed_responses
SEMI JOIN declared USING (source_name)
LEFT JOIN checked USING (extract_id)
