-- uses: counted_votes
WITH cells AS (
    FROM (
        SELECT
            row_number() OVER () AS listing,
            ano_eleicao AS y, num_turno AS r, sigla_ue AS u, codigo_cargo AS o,
            numero_candidato AS b,
            * EXCLUDE (
                num_titulo_eleitoral_candidato, descricao_eleicao, descricao_cargo,
                data_geracao, hora_geracao
            )
        FROM candidates
    )
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (listing, y, r, u, o, b))))
), gaps AS (
    SELECT *, count(*) OVER (PARTITION BY listing) = 1 AS sole FROM cells WHERE written IS NULL
), touched AS (
    SELECT o, column_name, sum(n) AS votes
    FROM (SELECT DISTINCT y, r, u, o, b, column_name FROM gaps)
    JOIN counted_votes
        ON ano_eleicao = y AND num_turno = r AND sigla_ue = u AND codigo_cargo = o
        AND numero_candidato = b
    GROUP BY ALL
)
SELECT
    o AS codigo_cargo,
    column_name,
    count(*) AS null_rows,
    count(*) FILTER (sole) AS sole_rows,
    coalesce(any_value(votes), 0)::BIGINT AS votes
FROM gaps
LEFT JOIN touched USING (o, column_name)
GROUP BY ALL
