-- uses: counted_votes
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, cod_mun_tse, num_zona, num_secao,
    numero_candidato, qtde_votos, data_geracao, hora_geracao,
    CASE
        WHEN num_turno || sigla_ue || numero_candidato || cod_mun_tse || num_zona || num_secao
            IS NULL THEN 'null_key'
        WHEN NOT regexp_full_match(numero_candidato, '\d{2,5}') THEN 'bad_ballot'
        WHEN n IS NULL THEN 'bad_count'
        WHEN n < 0 THEN 'negative_count'
        WHEN stamped_at IS NULL THEN 'bad_stamp'
    END AS reason
FROM counted_votes
WHERE reason IS NOT NULL
