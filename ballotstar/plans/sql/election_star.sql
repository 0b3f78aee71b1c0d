-- uses: general_totals, candidacy_dimension, person_dimension, vote_total_dimension
SELECT id_dim_info_ano, person_dimension.id AS id_dim_candidato, id_dim_votacao
FROM general_totals
JOIN (
    SELECT ano_eleicao, cpf_candidato, num_turno, sigla_ue, max(id) AS id_dim_info_ano
    FROM candidacy_dimension
    GROUP BY ALL
) USING (ano_eleicao, cpf_candidato, num_turno, sigla_ue)
JOIN (
    SELECT ano_eleicao, cpf_candidato, num_turno, sigla_ue, max(id) AS id_dim_votacao
    FROM vote_total_dimension
    GROUP BY ALL
) USING (ano_eleicao, cpf_candidato, num_turno, sigla_ue)
LEFT JOIN person_dimension USING (num_titulo_eleitoral_candidato)
