-- uses: counted_votes
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, cod_mun_tse, num_zona,
    num_secao, qtde_votos AS written_count, n AS qtde_votos
FROM counted_votes
