-- uses: zone_sums
SELECT
    v.*,
    c.* EXCLUDE (
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato,
        descricao_eleicao, descricao_cargo, data_geracao, hora_geracao
    )
FROM zone_sums v
LEFT JOIN candidates c
    ON v.ano_eleicao = c.ano_eleicao AND v.codigo_cargo = c.codigo_cargo
    AND v.num_turno IS NOT DISTINCT FROM c.num_turno
    AND v.sigla_ue IS NOT DISTINCT FROM c.sigla_ue
    AND v.numero_candidato IS NOT DISTINCT FROM c.numero_candidato
