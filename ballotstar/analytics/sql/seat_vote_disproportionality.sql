-- uses: valid_votes, recorded_seats
WITH parties AS (
    SELECT ano_eleicao, num_turno, sigla_ue, codigo_cargo, party, sum(v) AS v, sum(s) AS s
    FROM (
        SELECT ano_eleicao, num_turno, sigla_ue, codigo_cargo, party, n AS v, 0 AS s
        FROM valid_votes
        UNION ALL
        SELECT * REPLACE (left(numero_candidato, 2) AS numero_candidato), 0, 1 FROM recorded_seats
    )
    GROUP BY ALL
), races AS (
    SELECT * EXCLUDE (party, v, s), sum(s)::BIGINT AS seats, sum(v)::BIGINT AS valid_votes
    FROM parties
    GROUP BY ALL
)
SELECT
    races.*,
    sqrt(sum(pow(v / valid_votes - s / seats, 2)) / 2) AS gallagher,
    sum(if(s = 0, v, 0))::BIGINT AS wasted_votes
FROM races
NATURAL JOIN parties
WHERE seats > 0 AND valid_votes > 0
GROUP BY ALL
