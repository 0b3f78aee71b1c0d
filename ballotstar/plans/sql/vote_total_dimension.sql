-- uses: general_totals
SELECT
    row_number() OVER (
        ORDER BY ano_eleicao, cpf_candidato, num_turno, sigla_ue, total_votacao
    ) AS id,
    *
FROM (
    SELECT DISTINCT ano_eleicao, cpf_candidato, num_turno, total_votacao, sigla_ue
    FROM general_totals
)
