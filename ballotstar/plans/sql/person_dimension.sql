-- uses: general_totals
SELECT
    row_number() OVER (ORDER BY num_titulo_eleitoral_candidato) AS id,
    max(nome_candidato) AS nome_candidato,
    max(nome_urna_candidato) AS nome_urna_candidato,
    num_titulo_eleitoral_candidato
FROM general_totals
WHERE num_titulo_eleitoral_candidato IS NOT NULL
GROUP BY num_titulo_eleitoral_candidato
