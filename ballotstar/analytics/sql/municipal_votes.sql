-- The valid votes of every race, municipality and ballot number, and their share there.
-- uses: valid_votes
SELECT
    *,
    votes / sum(votes) OVER (
        PARTITION BY ano_eleicao, num_turno, sigla_ue, codigo_cargo, cod_mun_tse
    ) AS share
FROM (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, cod_mun_tse, numero_candidato,
        sum(n)::BIGINT AS votes
    FROM valid_votes
    WHERE num_turno || sigla_ue || cod_mun_tse IS NOT NULL
    GROUP BY ALL
)
