-- uses: bound_records
SELECT
    extract_id,
    v['ano_eleicao'] AS ano_eleicao,
    v['num_turno'] AS num_turno,
    v['descricao_eleicao'] AS descricao_eleicao,
    v['sigla_uf'] AS sigla_uf,
    v['sigla_ue'] AS sigla_ue,
    v['descricao_ue'] AS descricao_ue,
    v['codigo_cargo'] AS codigo_cargo,
    v['descricao_cargo'] AS descricao_cargo,
    v['numero_partido'] AS numero_partido,
    v['sigla_partido'] AS sigla_partido,
    v['nome_candidato'] AS nome_candidato,
    v['numero_candidato'] AS numero_candidato,
    v['cpf_candidato'] AS cpf_candidato,
    v['nome_urna_candidato'] AS nome_urna_candidato,
    v['cod_situacao_candidatura'] AS cod_situacao_candidatura,
    v['des_situacao_candidatura'] AS des_situacao_candidatura,
    v['nome_partido'] AS nome_partido,
    v['codigo_legenda'] AS codigo_legenda,
    v['sigla_legenda'] AS sigla_legenda,
    v['composicao_legenda'] AS composicao_legenda,
    v['nome_coligacao'] AS nome_coligacao,
    v['codigo_ocupacao'] AS codigo_ocupacao,
    v['descricao_ocupacao'] AS descricao_ocupacao,
    v['data_nascimento'] AS data_nascimento,
    v['num_titulo_eleitoral_candidato'] AS num_titulo_eleitoral_candidato,
    v['idade_data_eleicao'] AS idade_data_eleicao,
    v['codigo_sexo'] AS codigo_sexo,
    v['descricao_sexo'] AS descricao_sexo,
    v['cod_grau_instrucao'] AS cod_grau_instrucao,
    v['descricao_grau_instrucao'] AS descricao_grau_instrucao,
    v['codigo_estado_civil'] AS codigo_estado_civil,
    v['descricao_estado_civil'] AS descricao_estado_civil,
    v['codigo_cor_raca'] AS codigo_cor_raca,
    v['descricao_cor_raca'] AS descricao_cor_raca,
    v['codigo_nacionalidade'] AS codigo_nacionalidade,
    v['descricao_nacionalidade'] AS descricao_nacionalidade,
    v['sigla_uf_nascimento'] AS sigla_uf_nascimento,
    v['codigo_municipio_nascimento'] AS codigo_municipio_nascimento,
    v['nome_municipio_nascimento'] AS nome_municipio_nascimento,
    v['despesa_max_campanha'] AS despesa_max_campanha,
    v['cod_sit_tot_turno'] AS cod_sit_tot_turno,
    v['desc_sit_tot_turno'] AS desc_sit_tot_turno,
    v['email_candidato'] AS email_candidato
FROM bound_records
WHERE source_name = 'candidatos' AND NOT bad
