SELECT * EXCLUDE (data_geracao, hora_geracao)
FROM candidates
WHERE num_turno = '1' AND des_situacao_candidatura = 'DEFERIDO'
