-- Votes at regional level 0.
-- uses: counted_votes
SELECT
    ano_eleicao, num_turno, descricao_eleicao, sigla_ue, codigo_cargo, descricao_cargo,
    numero_candidato, coalesce(sum(n), 0)::BIGINT AS qtde_votos
FROM counted_votes
GROUP BY ALL
