WITH loaded AS (
    SELECT nullif(COLUMNS(* EXCLUDE (data_geracao, hora_geracao)), '') FROM coalitions
)
SELECT DISTINCT ON (ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_partido)
    * EXCLUDE (fields)
FROM (SELECT *, [coalesce(x, '') FOR x IN list_value(*COLUMNS(*))] AS fields FROM loaded)
ORDER BY fields
