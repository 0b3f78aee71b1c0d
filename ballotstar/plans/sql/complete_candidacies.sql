SELECT * EXCLUDE (data_geracao, hora_geracao)
FROM candidates
WHERE COLUMNS(* EXCLUDE (
    num_titulo_eleitoral_candidato, descricao_eleicao, descricao_cargo, data_geracao, hora_geracao
)) IS NOT NULL
