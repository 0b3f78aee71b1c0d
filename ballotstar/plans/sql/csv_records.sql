-- Every record of every response, the header being number 1, with its unquoted fields.
WITH cut AS (
    SELECT
        extract_id,
        unnest(pieces) AS piece,
        generate_subscripts(pieces, 1) AS piece_no
    FROM (
        SELECT
            extract_id,
            regexp_extract_all(
                regexp_replace(body, '^\x{FEFF}', '') || E'\r\n',
                '("([^"]|"")*$)|(("([^"]|"")*")?[^,\n]*[,\n])'
            ) AS pieces
        FROM csv_extracts
    )
), fields AS (
    SELECT
        extract_id,
        piece_no,
        regexp_full_match(piece, '"([^"]|"")*') AS unclosed,
        regexp_replace(piece, '(,|\r?\n)$', '') AS written,
        1 + count(*) FILTER (ends_with(piece, E'\n')) OVER (
            PARTITION BY extract_id ORDER BY piece_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no,
        if(
            starts_with(written, '"'),
            replace(regexp_extract(written, '^"(([^"]|"")*)', 1), '""', '"')
            || regexp_replace(written, '^"([^"]|"")*"?', ''),
            written
        ) AS field
    FROM cut
)
SELECT
    extract_id,
    row_number() OVER (PARTITION BY extract_id ORDER BY line_no) AS record_no,
    list(field ORDER BY piece_no) AS fields,
    bool_or(unclosed) AS unclosed
FROM fields
GROUP BY extract_id, line_no
HAVING list(written) <> ['']
