SELECT row_number() OVER (ORDER BY sequencial_coligacao) AS id, *
FROM (
    SELECT
        sequencial_coligacao,
        max(sigla_coligacao) AS sigla_coligacao,
        max(nome_coligacao) AS nome_coligacao,
        max(composicao_coligacao) AS composicao_coligacao
    FROM coalitions
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
