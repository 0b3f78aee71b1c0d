-- The latest usable response of every request.
-- uses: headed_responses
SELECT DISTINCT ON (source_name, ano, cargo, area) source_name, ano, cargo, area, extract_id
FROM headed_responses
WHERE usable
ORDER BY fetched_at DESC, extract_id DESC
