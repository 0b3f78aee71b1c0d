SELECT
    sigla_uf, sigla_ue, numero_candidato, nome_candidato, nome_urna_candidato, sigla_partido,
    num_titulo_eleitoral_candidato, desc_sit_tot_turno
FROM candidates
WHERE ano_eleicao = '2016' AND codigo_cargo = '13'
    AND codigo_sexo = '4' AND des_situacao_candidatura = 'DEFERIDO'
