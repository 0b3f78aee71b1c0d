SELECT
    max(id) AS id,
    max(nome_candidato) AS nome_candidato,
    max(nome_urna_candidato) AS nome_urna_candidato,
    num_titulo_eleitoral_candidato
FROM stored_people
WHERE num_titulo_eleitoral_candidato IS NOT NULL
GROUP BY ALL
