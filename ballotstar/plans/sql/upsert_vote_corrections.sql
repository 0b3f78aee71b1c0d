-- uses: counted_votes
SELECT DISTINCT ON (
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, cod_mun_tse, num_zona, num_secao,
    numero_candidato
)
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, cod_mun_tse, num_zona, num_secao,
    numero_candidato, n AS qtde_votos, strftime(v.stamped_at, '%Y-%m-%d %H:%M:%S') AS stamped_at
FROM counted_votes v
WHERE num_turno || sigla_ue || cod_mun_tse || num_zona || num_secao || numero_candidato IS NOT NULL
ORDER BY v.stamped_at DESC NULLS LAST, n DESC NULLS LAST
