-- uses: party_votes
WITH spreads AS (
    SELECT
        ano_eleicao, codigo_cargo, party,
        count(*) AS municipalities,
        count(votes) AS present_in,
        avg(coalesce(votes / total, 0)) AS mean_share,
        list(coalesce(votes / total, 0)) AS shares
    FROM (SELECT DISTINCT ano_eleicao, codigo_cargo, party FROM party_votes)
    NATURAL JOIN (SELECT DISTINCT ano_eleicao, codigo_cargo, cod_mun_tse FROM party_votes)
    NATURAL LEFT JOIN party_votes
    GROUP BY ALL
)
SELECT
    * EXCLUDE (shares),
    1 - list_sum([list_sum([abs(x - y) FOR y IN shares]) FOR x IN shares])
    / (2 * municipalities * municipalities * mean_share) AS nationalization
FROM spreads
