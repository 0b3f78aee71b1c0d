-- uses: caps_and_votes
SELECT
    *,
    spending_cap::DOUBLE / votes AS cap_per_vote,
    cume_dist() OVER (
        PARTITION BY ano_eleicao, codigo_cargo
        ORDER BY (spending_cap::DECIMAL(30, 2) * 100)::BIGINT // votes
    ) AS cost_percentile
FROM caps_and_votes
