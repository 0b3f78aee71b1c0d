-- uses: person_lookup
SELECT * REPLACE (row_number() OVER (ORDER BY num_titulo_eleitoral_candidato) AS id)
FROM (FROM person_lookup WHERE COLUMNS(*) IS NOT NULL)
