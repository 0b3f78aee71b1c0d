-- uses: bound_records
SELECT
    extract_id,
    v['ano_eleicao'] AS ano_eleicao,
    v['num_secao'] AS num_secao,
    v['num_zona'] AS num_zona,
    v['codigo_micro'] AS codigo_micro,
    v['nome_micro'] AS nome_micro,
    v['codigo_meso'] AS codigo_meso,
    v['nome_meso'] AS nome_meso,
    v['uf'] AS uf,
    v['nome_uf'] AS nome_uf,
    v['codigo_macro'] AS codigo_macro,
    v['nome_macro'] AS nome_macro,
    v['cod_mun_tse'] AS cod_mun_tse,
    v['cod_mun_ibge'] AS cod_mun_ibge,
    v['nome_municipio'] AS nome_municipio,
    v['num_turno'] AS num_turno,
    v['descricao_eleicao'] AS descricao_eleicao,
    v['sigla_ue'] AS sigla_ue,
    v['codigo_cargo'] AS codigo_cargo,
    v['descricao_cargo'] AS descricao_cargo,
    v['numero_candidato'] AS numero_candidato,
    CASE
        WHEN regexp_full_match(v['qtde_votos'], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND amount = floor(amount)
        THEN try_cast(amount AS BIGINT)
    END AS qtde_votos
FROM (SELECT *, try_cast(v['qtde_votos'] AS DECIMAL(38, 18)) AS amount FROM bound_records)
WHERE source_name = 'votos' AND NOT bad
