-- uses: election_star
SELECT
    c.ano_eleicao,
    c.codigo_cargo,
    count(*) AS facts,
    count(DISTINCT id_dim_candidato) AS people,
    sum(total_votacao)::BIGINT AS votes,
    min(c.id) AS first_id,
    max(c.id) AS last_id
FROM election_star
JOIN candidacy_dimension c ON c.id = id_dim_info_ano
JOIN vote_total_dimension t ON t.id = id_dim_votacao
GROUP BY ALL
