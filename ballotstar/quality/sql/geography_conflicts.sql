WITH found AS (
    SELECT
        cod_mun_tse, column_name, found_value, count(*) AS vote_rows,
        min(ano_eleicao) AS first_year, max(ano_eleicao) AS last_year
    FROM votes
    UNPIVOT INCLUDE NULLS (
        found_value FOR column_name IN (nome_municipio, cod_mun_ibge, codigo_micro, codigo_meso, uf)
    )
    WHERE cod_mun_tse IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    found_value IS NOT DISTINCT FROM (
        SELECT first(found_value ORDER BY vote_rows DESC, found_value)
        FROM found rival
        WHERE rival.cod_mun_tse = found.cod_mun_tse AND rival.column_name = found.column_name
            AND found_value IS NOT NULL
    ) AS preferred
FROM found
QUALIFY count(*) OVER (PARTITION BY cod_mun_tse, column_name) > 1
