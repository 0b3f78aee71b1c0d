SELECT row_number() OVER (ORDER BY races) AS position, *
FROM (
    SELECT DISTINCT ano_eleicao, num_turno, sigla_ue, codigo_cargo, sigla_uf FROM coalitions
) races
WHERE COLUMNS(*) IS NOT NULL
