-- uses: valid_votes
WITH parties AS (
    SELECT
        ano_eleicao, cod_mun_tse, num_zona, num_secao, party,
        sum(if(codigo_cargo = '6', n, 0)) AS f,
        sum(if(codigo_cargo IN ('7', '8'), n, 0)) AS s
    FROM valid_votes
    WHERE num_turno = '1'
    GROUP BY ALL
), sections AS (
    SELECT * EXCLUDE (party, f, s), sum(f)::BIGINT AS federal_votes, sum(s)::BIGINT AS state_votes
    FROM parties
    GROUP BY ALL
)
SELECT
    sections.*,
    count(*) FILTER (f > 0 AND s > 0) AS shared_parties,
    sum(abs(f / federal_votes - s / state_votes)) / 2 AS split_index
FROM sections
NATURAL JOIN parties
WHERE federal_votes > 0 AND state_votes > 0
GROUP BY ALL
