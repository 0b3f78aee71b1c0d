-- The records of the usable responses, with their values by the header's distinct names.
-- uses: csv_records, headed_responses, missing_tokens
SELECT
    extract_id,
    source_name,
    unclosed OR len(fields) > len(header) AS bad,
    len(fields) < len(header) AS short,
    map(names, [kept[list_position(header, x)] FOR x IN names]) AS v
FROM (
    SELECT
        *,
        list_distinct(header) AS names,
        [if(list_contains(tokens, x), NULL, x) FOR x IN fields] AS kept
    FROM (SELECT *, (FROM missing_tokens) AS tokens FROM headed_responses WHERE usable)
    JOIN csv_records USING (extract_id)
    WHERE record_no > 1
)
