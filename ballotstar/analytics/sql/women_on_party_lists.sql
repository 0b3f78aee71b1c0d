-- uses: ballot_votes
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_partido,
    count(*) AS candidates,
    count(*) FILTER (woman) AS women,
    coalesce(sum(votes), 0)::BIGINT AS votes,
    coalesce(sum(votes) FILTER (woman), 0)::BIGINT AS women_votes,
    women / count(*) AS women_share,
    women_votes / sum(votes) AS women_vote_share
FROM (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato,
        max(numero_partido) AS numero_partido,
        bool_or(codigo_sexo = '4') AS woman
    FROM candidates
    WHERE codigo_cargo IN ('6', '7', '8', '13')
        AND num_turno || sigla_ue || numero_candidato || numero_partido IS NOT NULL
    GROUP BY ALL
)
NATURAL LEFT JOIN ballot_votes
GROUP BY ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_partido
