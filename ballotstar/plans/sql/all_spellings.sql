-- The stored people and the candidates' names together; the latter have no id.
-- uses: padded_candidates
SELECT id, nome_candidato, nome_urna_candidato, num_titulo_eleitoral_candidato FROM stored_people
UNION ALL
SELECT NULL, nome_candidato, nome_urna_candidato, num_titulo_eleitoral_candidato
FROM padded_candidates
