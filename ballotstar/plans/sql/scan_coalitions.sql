SELECT * EXCLUDE (data_geracao, hora_geracao)
FROM coalitions
WHERE ano_eleicao = '2012' AND codigo_cargo = '11' AND tipo_legenda = 'COLIGAÇÃO'
