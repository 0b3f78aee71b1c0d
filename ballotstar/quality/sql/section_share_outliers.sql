-- uses: valid_votes
WITH cells AS (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, cod_mun_tse, num_zona, num_secao,
        numero_candidato, sum(n) AS own
    FROM valid_votes
    WHERE codigo_cargo IN ('1', '3', '5', '11')
        AND num_turno || sigla_ue || cod_mun_tse || num_zona || num_secao IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT * EXCLUDE (own, total), coalesce(own, 0) / total AS share
    FROM (SELECT * EXCLUDE (numero_candidato, own), sum(own) AS total FROM cells GROUP BY ALL)
    NATURAL JOIN (SELECT DISTINCT * EXCLUDE (num_zona, num_secao, own) FROM cells)
    NATURAL LEFT JOIN cells
), medians AS (
    SELECT * EXCLUDE (num_zona, num_secao, share), median(share) AS median_share
    FROM shares
    GROUP BY ALL
    HAVING count(*) >= 5
), spreads AS (
    SELECT * EXCLUDE (num_zona, num_secao, share), median(abs(share - median_share)) AS mad
    FROM shares
    NATURAL JOIN medians
    GROUP BY ALL
)
SELECT *, 0.6745::DOUBLE * (share - median_share) / mad AS score
FROM shares
NATURAL JOIN spreads
WHERE mad >= 0.000001 AND abs(score) > 3.5
