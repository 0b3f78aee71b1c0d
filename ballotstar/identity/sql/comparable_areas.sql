WITH RECURSIVE placed AS (
    SELECT DISTINCT cod_mun_tse, [uf, num_zona] AS zone
    FROM votes
    WHERE cod_mun_tse || uf || num_zona IS NOT NULL
), reach AS (
    SELECT cod_mun_tse AS node, cod_mun_tse AS reached FROM placed
    UNION
    SELECT node, b.cod_mun_tse
    FROM reach
    JOIN placed a ON a.cod_mun_tse = reached
    JOIN placed b USING (zone)
)
SELECT
    node AS cod_mun_tse,
    min(reached) AS area_id,
    count(DISTINCT reached) AS municipalities,
    count(DISTINCT zone) AS zones
FROM reach
JOIN placed ON placed.cod_mun_tse = reached
GROUP BY node
