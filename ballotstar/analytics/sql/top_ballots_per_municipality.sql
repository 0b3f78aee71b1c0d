-- uses: municipal_votes
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo, cod_mun_tse,
    row_number() OVER (
        PARTITION BY ano_eleicao, num_turno, sigla_ue, codigo_cargo, cod_mun_tse
        ORDER BY votes DESC, numero_candidato
    )::INTEGER AS place,
    numero_candidato, votes, share
FROM municipal_votes
QUALIFY place <= 3
