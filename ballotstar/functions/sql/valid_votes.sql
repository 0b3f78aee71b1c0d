-- The vote rows with a positive count for a candidate or a party.
-- uses: counted_votes
SELECT *, left(numero_candidato, 2) AS party
FROM counted_votes
WHERE n > 0
    AND regexp_full_match(numero_candidato, '\d{2,}')
    AND numero_candidato NOT IN ('95', '96', '97')
