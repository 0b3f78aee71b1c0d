-- uses: zone_sums
WITH zones AS (
    SELECT
        * EXCLUDE (cod_mun_tse, cod_mun_ibge, nome_municipio, qtde_votos),
        sum(qtde_votos)::BIGINT AS qtde_votos
    FROM zone_sums
    GROUP BY ALL
)
SELECT
    v.*, sigla_uf, tipo_legenda, sigla_partido, nome_partido, sigla_coligacao, nome_coligacao,
    composicao_coligacao, sequencial_coligacao
FROM zones v
LEFT JOIN coalitions t
    ON v.ano_eleicao = t.ano_eleicao AND v.codigo_cargo = t.codigo_cargo
    AND v.num_turno IS NOT DISTINCT FROM t.num_turno
    AND v.sigla_ue IS NOT DISTINCT FROM t.sigla_ue
    AND v.numero_candidato IS NOT DISTINCT FROM t.numero_partido
