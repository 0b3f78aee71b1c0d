-- The valid first-round votes of every party in every year, office and municipality.
-- uses: valid_votes
SELECT *, sum(votes) OVER (PARTITION BY ano_eleicao, codigo_cargo, cod_mun_tse) AS total
FROM (
    SELECT ano_eleicao, codigo_cargo, cod_mun_tse, party, sum(n)::BIGINT AS votes
    FROM valid_votes
    WHERE num_turno = '1' AND cod_mun_tse IS NOT NULL
    GROUP BY ALL
)
