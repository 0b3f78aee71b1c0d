-- uses: valid_votes
WITH cells AS (
    SELECT
        ano_eleicao, uf, cod_mun_tse, num_zona, num_secao, party,
        sum(if(codigo_cargo = '1', n, 0)) AS p,
        sum(if(codigo_cargo = '6', n, 0)) AS d
    FROM valid_votes
    WHERE num_turno = '1' AND uf || cod_mun_tse || num_zona || num_secao IS NOT NULL
    GROUP BY ALL
), polls AS (
    SELECT * EXCLUDE (party, p, d), sum(p) AS all_p, sum(d) AS all_d
    FROM cells
    GROUP BY ALL
    HAVING all_p > 0 AND all_d > 0
), parties AS (
    SELECT ano_eleicao, uf, party
    FROM cells
    NATURAL JOIN polls
    GROUP BY ALL
    HAVING sum(p) > 0 AND sum(d) > 0
)
SELECT
    ano_eleicao, uf, party,
    count(*) AS sections,
    avg(x) AS president_share,
    avg(y) AS deputy_share,
    if(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT *, coalesce(p, 0) / all_p AS x, coalesce(d, 0) / all_d AS y
    FROM polls
    NATURAL JOIN parties
    NATURAL LEFT JOIN cells
)
GROUP BY ALL
