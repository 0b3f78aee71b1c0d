SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, nome_candidato,
    num_titulo_eleitoral_candidato AS written_voter_id,
    regexp_extract(written_voter_id, '^[+-]?')
    || repeat('0', 12 - length(written_voter_id))
    || regexp_replace(written_voter_id, '^[+-]', '') AS num_titulo_eleitoral_candidato
FROM candidates
