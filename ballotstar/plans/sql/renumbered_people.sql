SELECT * REPLACE (
    row_number() OVER (
        ORDER BY
            num_titulo_eleitoral_candidato NULLS FIRST,
            nome_candidato NULLS FIRST,
            nome_urna_candidato NULLS FIRST
    ) AS id
)
FROM stored_people
