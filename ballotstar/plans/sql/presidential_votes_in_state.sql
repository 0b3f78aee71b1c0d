-- uses: votes_cast_in_state
SELECT
    v.ano_eleicao, v.num_turno, v.sigla_ue, v.numero_candidato, v.descricao_eleicao,
    v.descricao_cargo, v.qtde_votos, c.nome_urna_candidato, c.sigla_partido, c.sigla_uf
FROM votes_cast_in_state v
LEFT JOIN candidates c
    ON v.ano_eleicao = c.ano_eleicao AND v.codigo_cargo = c.codigo_cargo
    AND v.num_turno IS NOT DISTINCT FROM c.num_turno
    AND v.sigla_ue IS NOT DISTINCT FROM c.sigla_ue
    AND v.numero_candidato IS NOT DISTINCT FROM c.numero_candidato
WHERE v.codigo_cargo = '1'
