-- Votes at regional level 7.
-- uses: section_sums
SELECT * EXCLUDE (num_secao, qtde_votos), sum(qtde_votos)::BIGINT AS qtde_votos
FROM section_sums
GROUP BY ALL
