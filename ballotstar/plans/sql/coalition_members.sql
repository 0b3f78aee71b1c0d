SELECT *
FROM (
    SELECT DISTINCT sequencial_coligacao, sigla_coligacao, nome_coligacao, composicao_coligacao
    FROM coalitions
)
WHERE COLUMNS(*) IS NOT NULL
