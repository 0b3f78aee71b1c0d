WITH versions AS (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, cpf_candidato,
        try_strptime(data_geracao || ' ' || hora_geracao, '%d/%m/%Y %H:%M:%S') AS stamped_at,
        list_value(*COLUMNS(* EXCLUDE (data_geracao, hora_geracao))) AS fields
    FROM candidates
    WHERE regexp_full_match(data_geracao, '\d\d/\d\d/\d{4}')
        AND regexp_full_match(hora_geracao, '\d\d:\d\d:\d\d')
), histories AS (
    SELECT
        * EXCLUDE (stamped_at, fields),
        list(fields ORDER BY stamped_at, [coalesce('=' || x, '') FOR x IN fields]) AS history
    FROM versions
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT
        * EXCLUDE (history),
        unnest((SELECT list(column_name) FROM (DESCRIBE candidates))) AS column_name,
        unnest(history[1]) AS old_value,
        unnest(history[-1]) AS new_value
    FROM histories
)
WHERE old_value IS DISTINCT FROM new_value
