-- uses: identified_candidates
WITH years AS (
    SELECT person, ano_eleicao, max(numero_partido) AS party, bool_or(won) AS won
    FROM identified_candidates
    WHERE numero_partido IS NOT NULL AND regexp_full_match(ano_eleicao, '\d{4}')
    GROUP BY ALL
)
SELECT *, people / sum(people) OVER (PARTITION BY ano_eleicao, from_party) AS share
FROM (
    SELECT
        later.ano_eleicao,
        earlier.party AS from_party,
        later.party AS to_party,
        count(*) AS people,
        count(*) FILTER (earlier.won) AS elected_before
    FROM years later
    ASOF JOIN years earlier
        ON later.person = earlier.person AND later.ano_eleicao > earlier.ano_eleicao
    GROUP BY ALL
)
