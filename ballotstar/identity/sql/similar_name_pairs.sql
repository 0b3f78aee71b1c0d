-- uses: identified_candidates
-- DuckDB measures edits in bytes, which is the same for names that fold to ASCII.
WITH spellings AS (
    SELECT DISTINCT
        person,
        data_nascimento,
        trim(
            regexp_replace(upper(strip_accents(nome_candidato)), '[ \t\r\n]+', ' ', 'g'), ' '
        ) AS name
    FROM identified_candidates
    WHERE name <> '' AND data_nascimento <> '01/01/1900'
)
SELECT
    a.person AS person_a,
    b.person AS person_b,
    min(levenshtein(a.name, b.name))::INTEGER AS distance
FROM spellings a
JOIN spellings b USING (data_nascimento)
WHERE a.person < b.person
GROUP BY ALL
HAVING distance <= 2
