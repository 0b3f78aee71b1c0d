-- The first-round candidates that have both a spending cap and votes.
-- uses: ballot_votes
SELECT ano_eleicao, sigla_ue, codigo_cargo, numero_candidato, spending_cap, votes
FROM (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato,
        max(replace(despesa_max_campanha, ',', '.')::DECIMAL(18, 2)) AS spending_cap
    FROM candidates
    WHERE num_turno = '1' AND regexp_full_match(despesa_max_campanha, '\d{1,15}([.,]\d{1,2})?')
    GROUP BY ALL
)
NATURAL JOIN ballot_votes
WHERE spending_cap > 0
