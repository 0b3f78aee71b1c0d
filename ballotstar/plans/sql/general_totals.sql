-- The source of the election star.
-- uses: candidate_vote_totals, election_calendar
SELECT *
FROM candidate_vote_totals
SEMI JOIN (FROM election_calendar WHERE is_general) USING (ano_eleicao, codigo_cargo)
