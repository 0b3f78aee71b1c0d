-- uses: padded_candidates, person_lookup
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, c.nome_candidato,
    num_titulo_eleitoral_candidato, p.id AS id_dim_candidato, p.nome_urna_candidato
FROM padded_candidates c
LEFT JOIN person_lookup p USING (num_titulo_eleitoral_candidato)
