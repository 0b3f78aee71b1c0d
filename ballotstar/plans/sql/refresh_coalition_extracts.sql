-- uses: bound_records, current_responses
SELECT
    extract_id,
    v['ano_eleicao'] AS ano_eleicao,
    v['num_turno'] AS num_turno,
    v['descricao_eleicao'] AS descricao_eleicao,
    v['sigla_uf'] AS sigla_uf,
    v['sigla_ue'] AS sigla_ue,
    v['codigo_cargo'] AS codigo_cargo,
    v['descricao_cargo'] AS descricao_cargo,
    v['tipo_legenda'] AS tipo_legenda,
    v['numero_partido'] AS numero_partido,
    v['sigla_partido'] AS sigla_partido,
    v['nome_partido'] AS nome_partido,
    v['sigla_coligacao'] AS sigla_coligacao,
    v['nome_coligacao'] AS nome_coligacao,
    v['composicao_coligacao'] AS composicao_coligacao,
    v['sequencial_coligacao'] AS sequencial_coligacao
FROM bound_records
SEMI JOIN current_responses USING (extract_id)
WHERE source_name = 'legendas' AND NOT bad
