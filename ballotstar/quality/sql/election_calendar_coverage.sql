-- uses: election_calendar
SELECT
    ano_eleicao,
    codigo_cargo,
    count(*) FILTER (origin = 'votes') AS vote_rows,
    count(*) FILTER (origin = 'candidates') AS candidate_rows,
    count(*) FILTER (origin = 'coalitions') AS coalition_rows,
    CASE
        WHEN NOT bool_or(origin = 'calendar') THEN 'off_calendar'
        WHEN count(DISTINCT origin) = 4 THEN 'complete'
        WHEN count(DISTINCT origin) = 1 THEN 'missing'
        ELSE 'partial'
    END AS status
FROM (
    SELECT ano_eleicao, codigo_cargo, 'calendar' AS origin FROM election_calendar
    UNION ALL
    SELECT ano_eleicao, codigo_cargo, 'votes' FROM votes
    UNION ALL
    SELECT ano_eleicao, codigo_cargo, 'candidates' FROM candidates
    UNION ALL
    SELECT ano_eleicao, codigo_cargo, 'coalitions' FROM coalitions
)
GROUP BY ALL
