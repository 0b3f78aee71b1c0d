-- uses: counted_votes
SELECT
    l::INTEGER AS regional_level,
    ano_eleicao,
    if(l = 9, num_secao, NULL) AS num_secao,
    if(l >= 7, num_zona, NULL) AS num_zona,
    if(l >= 5, codigo_micro, NULL) AS codigo_micro,
    if(l >= 5, nome_micro, NULL) AS nome_micro,
    if(l >= 4, codigo_meso, NULL) AS codigo_meso,
    if(l >= 4, nome_meso, NULL) AS nome_meso,
    if(l >= 2, uf, NULL) AS uf,
    if(l >= 2, nome_uf, NULL) AS nome_uf,
    if(l >= 1, codigo_macro, NULL) AS codigo_macro,
    if(l >= 1, nome_macro, NULL) AS nome_macro,
    if(l IN (6, 7, 9), cod_mun_tse, NULL) AS cod_mun_tse,
    if(l IN (6, 7, 9), cod_mun_ibge, NULL) AS cod_mun_ibge,
    if(l IN (6, 7, 9), nome_municipio, NULL) AS nome_municipio,
    num_turno, descricao_eleicao, sigla_ue, codigo_cargo, descricao_cargo, numero_candidato,
    coalesce(sum(n), 0)::BIGINT AS qtde_votos
FROM (SELECT *, unnest([0, 1, 2, 4, 5, 6, 7, 8, 9]) AS l FROM counted_votes)
GROUP BY ALL
