-- The positive counts of every race and ballot number.
-- uses: counted_votes
SELECT ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, sum(n)::BIGINT AS votes
FROM counted_votes
WHERE n > 0
GROUP BY ALL
