-- uses: coalition_members, coalition_dimension
WITH members AS (
    FROM (
        FROM coalition_members
        UNION
        SELECT codigo_legenda, sigla_legenda, nome_coligacao, composicao_legenda FROM candidates
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT row_number() OVER (ORDER BY members) AS id, members.*, stored.id AS previous_id
FROM members
NATURAL LEFT JOIN coalition_dimension stored
