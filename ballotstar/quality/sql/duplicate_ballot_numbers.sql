SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato,
    count(*) AS listings,
    count(DISTINCT listing) AS versions,
    count(DISTINCT ltrim(cpf_candidato, '0')) AS people,
    CASE WHEN people > 1 THEN 'shared' WHEN versions > 1 THEN 'revised' ELSE 'repeated' END AS kind
FROM (SELECT * EXCLUDE (data_geracao, hora_geracao) FROM candidates) listing
GROUP BY ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato
HAVING listings > 1
