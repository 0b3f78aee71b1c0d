-- uses: valid_votes, recorded_seats
WITH ballots AS (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, coalesce(coalition, party) AS list_code,
        numero_candidato, sum(n)::BIGINT AS votes
    FROM valid_votes
    NATURAL LEFT JOIN (
        SELECT
            ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_partido AS party,
            max(sequencial_coligacao) AS coalition
        FROM coalitions
        GROUP BY ALL
    )
    GROUP BY ALL
), quotients AS (
    SELECT *, unnest(generate_series(1, seats)) AS nth
    FROM (SELECT * EXCLUDE (numero_candidato, votes), sum(votes) AS total FROM ballots GROUP BY ALL)
    NATURAL JOIN (
        SELECT * EXCLUDE (numero_candidato), count(*) AS seats FROM recorded_seats GROUP BY ALL
    )
), awarded AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY ano_eleicao, num_turno, sigla_ue, codigo_cargo
            ORDER BY total * 1000000000000 // nth DESC, total DESC, list_code
        )::INTEGER AS seat_no
    FROM quotients
    QUALIFY seat_no <= seats
), ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY ano_eleicao, num_turno, sigla_ue, codigo_cargo, list_code
            ORDER BY votes DESC, numero_candidato
        ) AS nth
    FROM ballots
    WHERE length(numero_candidato) > 2
)
SELECT ano_eleicao, num_turno, sigla_ue, codigo_cargo, seat_no, list_code, numero_candidato, votes
FROM awarded
NATURAL LEFT JOIN ranked
