-- uses: election_star
SELECT
    id_dim_candidato,
    p.num_titulo_eleitoral_candidato,
    p.nome_candidato,
    count(*) AS candidacies,
    count(DISTINCT c.ano_eleicao) AS elections,
    sum(total_votacao)::BIGINT AS votes,
    max(total_votacao) AS best_votes,
    first(c.ano_eleicao ORDER BY total_votacao DESC, c.id DESC) AS best_year,
    first(c.codigo_cargo ORDER BY total_votacao DESC, c.id DESC) AS best_office
FROM (SELECT DISTINCT * FROM election_star)
JOIN person_dimension p ON p.id = id_dim_candidato
JOIN candidacy_dimension c ON c.id = id_dim_info_ano
JOIN vote_total_dimension t ON t.id = id_dim_votacao
GROUP BY ALL
