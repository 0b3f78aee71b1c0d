-- uses: counted_votes
SELECT
    ano_eleicao, num_turno, codigo_cargo,
    CASE grouping(uf, cod_mun_tse)
        WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' ELSE 'nation'
    END AS area_level,
    uf, cod_mun_tse,
    sum(n)::BIGINT AS ballots,
    sum(if(numero_candidato = '95', n, 0))::BIGINT AS blank_votes,
    sum(if(numero_candidato IN ('96', '97'), n, 0))::BIGINT AS void_votes,
    (blank_votes + void_votes) / ballots AS spoiled_rate
FROM counted_votes
WHERE n > 0 AND num_turno || uf || cod_mun_tse IS NOT NULL
GROUP BY ano_eleicao, num_turno, codigo_cargo, ROLLUP (uf, cod_mun_tse)
