WITH placed AS (
    SELECT
        doc_id,
        generate_subscripts(lines, 1) AS place,
        unnest(lines) AS line,
        unnest([array_to_string(lines[i:i + 2], chr(10)) FOR i IN range(1, len(lines) - 1)]) AS run
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), judged AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed
    FROM (
        SELECT
            *,
            regexp_matches(coalesce(run, ''), '[^\x20\x09-\x0D]')
            AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS later
        FROM placed
    )
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(line) FILTER (removed) AS n_removed,
    if(
        count(line) > 0,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''),
        NULL
    ) AS text
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
