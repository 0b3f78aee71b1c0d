-- uses: candidacy_pairs, election_calendar
WITH source AS (
    SELECT * EXCLUDE (qtde_votos), sum(qtde_votos)::BIGINT AS total_votacao
    FROM candidacy_pairs
    SEMI JOIN (FROM election_calendar WHERE NOT is_general) USING (ano_eleicao, codigo_cargo)
    GROUP BY ALL
), marked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY ano_eleicao, cpf_candidato, num_turno, sigla_ue, total_votacao
        ) = 1 AS new_total
    FROM source
)
-- A key's greatest id is the number of members up to and including that key.
SELECT
    count(*) OVER up_to_key AS id_dim_info_ano,
    CASE
        WHEN num_titulo_eleitoral_candidato IS NOT NULL
        THEN dense_rank() OVER (ORDER BY num_titulo_eleitoral_candidato NULLS LAST)
    END AS id_dim_candidato,
    count(*) FILTER (new_total) OVER up_to_key AS id_dim_votacao,
    total_votacao
FROM marked
WINDOW up_to_key AS (
    ORDER BY ano_eleicao, cpf_candidato NULLS FIRST, num_turno NULLS FIRST, sigla_ue NULLS FIRST
)
