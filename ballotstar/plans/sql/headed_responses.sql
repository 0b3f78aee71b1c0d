-- The responses with their lower-cased header, null if they hold no record.
-- uses: csv_records
SELECT csv_extracts.* EXCLUDE (body), header, list_contains(header, 'ano_eleicao') AS usable
FROM csv_extracts
LEFT JOIN (
    SELECT extract_id, [lower(x) FOR x IN fields] AS header FROM csv_records WHERE record_no = 1
) USING (extract_id)
