-- uses: party_votes
WITH cells AS (
    FROM party_votes
    WHERE codigo_cargo = '6' AND ano_eleicao IN ('1998', '2002', '2006', '2010', '2014')
)
SELECT
    cod_mun_tse,
    party,
    max(coalesce(votes, 0)) FILTER (ano_eleicao = '1998') AS votes_1998,
    max(coalesce(votes, 0)) FILTER (ano_eleicao = '2002') AS votes_2002,
    max(coalesce(votes, 0)) FILTER (ano_eleicao = '2006') AS votes_2006,
    max(coalesce(votes, 0)) FILTER (ano_eleicao = '2010') AS votes_2010,
    max(coalesce(votes, 0)) FILTER (ano_eleicao = '2014') AS votes_2014
FROM (SELECT DISTINCT cod_mun_tse, party FROM cells)
NATURAL JOIN (SELECT DISTINCT cod_mun_tse, ano_eleicao FROM cells)
NATURAL LEFT JOIN cells
GROUP BY ALL
