SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, nome_urna_candidato,
    sigla_partido
FROM candidates
