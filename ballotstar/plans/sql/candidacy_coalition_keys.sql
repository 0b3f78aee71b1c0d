-- uses: coalition_dimension
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_partido,
    codigo_legenda AS sequencial_coligacao, found.* EXCLUDE (sequencial_coligacao)
FROM candidates
LEFT JOIN (
    SELECT
        sequencial_coligacao,
        max(id) AS id_dim_coalition,
        max(sigla_coligacao) AS sigla_coligacao,
        max(nome_coligacao) AS nome_coligacao,
        max(composicao_coligacao) AS composicao_coligacao
    FROM coalition_dimension
    GROUP BY ALL
) found ON found.sequencial_coligacao = codigo_legenda
