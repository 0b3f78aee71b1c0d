-- Votes at regional level 9.
-- uses: counted_votes
SELECT
    * EXCLUDE (qtde_votos, data_geracao, hora_geracao, n, stamped_at),
    coalesce(sum(n), 0)::BIGINT AS qtde_votos
FROM counted_votes
GROUP BY ALL
