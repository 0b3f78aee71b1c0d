-- uses: election_star
WITH members AS (
    SELECT
        'dim_info_ano' AS dimension, id, ano_eleicao <> '1998' AS was_there,
        (SELECT count(*) FROM election_star WHERE id_dim_info_ano = id) AS facts
    FROM candidacy_dimension
    UNION ALL
    SELECT
        'dim_votacao', id, ano_eleicao <> '1998',
        (SELECT count(*) FROM election_star WHERE id_dim_votacao = id)
    FROM vote_total_dimension
    UNION ALL
    SELECT
        'dim_candidato', id,
        EXISTS (
            FROM general_totals g
            WHERE g.num_titulo_eleitoral_candidato = p.num_titulo_eleitoral_candidato
                AND g.ano_eleicao <> '1998'
        ),
        (SELECT count(*) FROM election_star WHERE id_dim_candidato = id)
    FROM person_dimension p
)
SELECT
    dimension,
    id,
    CASE
        WHEN was_there THEN row_number() OVER (PARTITION BY dimension, was_there ORDER BY id)
    END AS previous_id,
    facts
FROM members
