-- The voter id is the only attribute that can be null, and a padded one is never empty.
-- uses: general_totals
SELECT
    row_number() OVER (
        ORDER BY ano_eleicao, cpf_candidato, num_turno, sigla_ue, attributes
    ) AS id,
    * EXCLUDE (attributes)
FROM (
    SELECT *, [coalesce(x, '') FOR x IN list_value(*COLUMNS(*))] AS attributes
    FROM (SELECT DISTINCT * EXCLUDE (total_votacao) FROM general_totals)
)
