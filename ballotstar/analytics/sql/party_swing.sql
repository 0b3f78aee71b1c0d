-- uses: party_votes
WITH later AS (
    FROM party_votes WHERE regexp_full_match(ano_eleicao, '\d{4}')
), earlier AS (
    SELECT
        printf('%04d', ano_eleicao::INTEGER + 4) AS ano_eleicao, codigo_cargo, cod_mun_tse, party,
        votes AS old_votes, total AS old_total
    FROM later
), compared AS (
    SELECT * REPLACE (coalesce(votes, 0) AS votes, coalesce(old_votes, 0) AS old_votes)
    FROM (SELECT * EXCLUDE (total) FROM later)
    NATURAL FULL JOIN (SELECT * EXCLUDE (old_total) FROM earlier)
)
SELECT
    ano_eleicao, codigo_cargo, cod_mun_tse, party, votes, old_votes AS previous_votes,
    votes / total AS share,
    old_votes / old_total AS previous_share,
    CASE
        WHEN old_votes = 0 THEN 'new'
        WHEN votes = 0 THEN 'gone'
        WHEN votes * old_total > old_votes * total THEN 'up'
        WHEN votes * old_total < old_votes * total THEN 'down'
        ELSE 'same'
    END AS trend
FROM compared
NATURAL JOIN (SELECT DISTINCT * EXCLUDE (party, votes) FROM later)
NATURAL JOIN (SELECT DISTINCT * EXCLUDE (party, old_votes) FROM earlier)
