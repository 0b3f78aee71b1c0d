-- The 43 candidate attributes with the voter id padded to 12 characters.
SELECT * EXCLUDE (data_geracao, hora_geracao) REPLACE (
    regexp_extract(num_titulo_eleitoral_candidato, '^[+-]?')
    || repeat('0', 12 - length(num_titulo_eleitoral_candidato))
    || regexp_replace(num_titulo_eleitoral_candidato, '^[+-]', '') AS num_titulo_eleitoral_candidato
)
FROM candidates
