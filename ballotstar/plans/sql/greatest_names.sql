-- Each voter id of either table with the greatest names seen for it.
-- uses: all_spellings
SELECT
    max(nome_candidato) AS nome_candidato,
    max(nome_urna_candidato) AS nome_urna_candidato,
    num_titulo_eleitoral_candidato
FROM all_spellings
WHERE num_titulo_eleitoral_candidato IS NOT NULL
GROUP BY ALL
