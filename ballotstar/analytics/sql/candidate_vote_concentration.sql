-- uses: municipal_votes
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato,
    sum(v)::BIGINT AS votes,
    count(*) AS municipalities,
    sum(weight * weight) AS concentration,
    sum(weight * share) AS dominance,
    first(cod_mun_tse ORDER BY v DESC, cod_mun_tse) AS stronghold
FROM (
    SELECT
        * RENAME (votes AS v),
        votes / sum(votes) OVER (
            PARTITION BY ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato
        ) AS weight
    FROM municipal_votes
    WHERE codigo_cargo IN ('6', '7', '8') AND length(numero_candidato) > 2
)
GROUP BY ALL
