-- uses: valid_votes
WITH shares AS (
    SELECT
        ano_eleicao, sigla_ue, codigo_cargo, party,
        sum(n) / sum(sum(n)) OVER (PARTITION BY ano_eleicao, sigla_ue, codigo_cargo) AS share
    FROM valid_votes
    WHERE num_turno = '1' AND regexp_full_match(ano_eleicao, '\d{4}') AND sigla_ue IS NOT NULL
    GROUP BY ano_eleicao, sigla_ue, codigo_cargo, party
), systems AS (
    SELECT
        ano_eleicao, sigla_ue, codigo_cargo,
        count(*) AS parties,
        1 / sum(share * share) AS effective_parties,
        lag(ano_eleicao) OVER (
            PARTITION BY sigla_ue, codigo_cargo ORDER BY ano_eleicao
        ) AS previous_year
    FROM shares
    GROUP BY ano_eleicao, sigla_ue, codigo_cargo
), changes AS (
    SELECT s.*, party, sum(if(x.ano_eleicao = s.ano_eleicao, share, -share)) AS change
    FROM systems s
    JOIN shares x USING (sigla_ue, codigo_cargo)
    WHERE x.ano_eleicao IN (s.ano_eleicao, s.previous_year)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (party, change),
    sum(abs(change)) FILTER (previous_year IS NOT NULL) / 2 AS volatility
FROM changes
GROUP BY ALL
