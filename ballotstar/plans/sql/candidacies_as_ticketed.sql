SELECT
    c.* EXCLUDE (
        num_turno, descricao_eleicao, sigla_uf, descricao_cargo, sigla_partido, nome_partido,
        nome_coligacao, data_geracao, hora_geracao
    ),
    t.* EXCLUDE (ano_eleicao, sigla_ue, codigo_cargo, numero_partido, data_geracao, hora_geracao)
FROM candidates c
LEFT JOIN coalitions t
    ON c.ano_eleicao = t.ano_eleicao AND c.codigo_cargo = t.codigo_cargo
    AND c.sigla_ue IS NOT DISTINCT FROM t.sigla_ue
    AND c.numero_partido IS NOT DISTINCT FROM t.numero_partido
