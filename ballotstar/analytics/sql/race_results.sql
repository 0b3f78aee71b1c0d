-- uses: ballot_votes
WITH results AS (
    SELECT * REPLACE (coalesce(votes, 0) AS votes)
    FROM (
        SELECT
            ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato,
            max(nome_urna_candidato) AS nome_urna_candidato
        FROM candidates
        WHERE num_turno || sigla_ue || numero_candidato IS NOT NULL
        GROUP BY ALL
    )
    NATURAL LEFT JOIN ballot_votes
)
SELECT
    * EXCLUDE (field),
    votes / nullif(list_sum(field), 0) AS share,
    (1 + len([x FOR x IN field IF x > votes]))::INTEGER AS place,
    votes - list_max([x FOR x IN field IF x < votes]) AS margin
FROM (
    SELECT
        *, list(votes) OVER (PARTITION BY ano_eleicao, num_turno, sigla_ue, codigo_cargo) AS field
    FROM results
)
