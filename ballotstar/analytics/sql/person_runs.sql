-- Every person's contests, and whether they won each.
-- uses: identified_candidates
SELECT
    person, ano_eleicao, ano_eleicao::INTEGER AS y, sigla_ue, codigo_cargo, bool_or(won) AS won
FROM identified_candidates
WHERE regexp_full_match(ano_eleicao, '\d{4}')
GROUP BY ALL
