SELECT * EXCLUDE (data_geracao, hora_geracao) FROM coalitions
