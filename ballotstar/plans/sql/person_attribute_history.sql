-- uses: identified_candidates
WITH states AS (
    SELECT DISTINCT ON (person, ano_eleicao)
        person, numero_partido, codigo_ocupacao, cod_grau_instrucao, codigo_estado_civil,
        ano_eleicao::INTEGER AS valid_from
    FROM identified_candidates
    WHERE regexp_full_match(ano_eleicao, '\d{4}')
    ORDER BY
        numero_partido DESC NULLS LAST, codigo_ocupacao DESC NULLS LAST,
        cod_grau_instrucao DESC NULLS LAST, codigo_estado_civil DESC NULLS LAST
), changes AS (
    SELECT *, [numero_partido, codigo_ocupacao, cod_grau_instrucao, codigo_estado_civil] AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY person ORDER BY valid_from)
)
SELECT
    person,
    (row_number() OVER by_year)::INTEGER AS version,
    * EXCLUDE (person, state),
    lead(valid_from) OVER by_year AS valid_to
FROM changes
WINDOW by_year AS (PARTITION BY person ORDER BY valid_from)
