-- The parties of every first-round list, with the states that its rows name.
SELECT DISTINCT
    ano_eleicao, sigla_ue, codigo_cargo, sequencial_coligacao, sigla_uf, numero_partido AS party
FROM coalitions
WHERE num_turno = '1' AND sigla_ue || sequencial_coligacao || numero_partido IS NOT NULL
