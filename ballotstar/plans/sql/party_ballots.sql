SELECT * RENAME (numero_partido AS numero_candidato) FROM coalitions
