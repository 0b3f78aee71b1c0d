-- uses: all_spellings
SELECT
    row_number() OVER (
        ORDER BY num_titulo_eleitoral_candidato, nome_candidato, nome_urna_candidato
    ) AS id,
    *
FROM (
    SELECT * EXCLUDE (id), max(id) AS previous_id
    FROM all_spellings
    WHERE COLUMNS(* EXCLUDE (id)) IS NOT NULL
    GROUP BY ALL
)
