SELECT row_number() OVER (ORDER BY parties) AS id, *
FROM (SELECT DISTINCT numero_partido, sigla_partido, nome_partido FROM coalitions) parties
WHERE COLUMNS(*) IS NOT NULL
