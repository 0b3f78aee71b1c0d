-- uses: counted_votes
WITH places AS (
    SELECT
        *, row_number() OVER (ORDER BY cod_mun_tse, num_zona, num_secao, uf, nome_municipio) AS id
    FROM (SELECT DISTINCT cod_mun_tse, num_zona, num_secao, uf, nome_municipio FROM votes)
    WHERE COLUMNS(*) IS NOT NULL
), races AS (
    SELECT
        *,
        row_number() OVER (
            ORDER BY ano_eleicao, num_turno, sigla_ue, codigo_cargo, descricao_eleicao
        ) AS id
    FROM (
        SELECT DISTINCT ano_eleicao, num_turno, sigla_ue, codigo_cargo, descricao_eleicao FROM votes
    )
    WHERE COLUMNS(*) IS NOT NULL
), ballots AS (
    SELECT numero_candidato, row_number() OVER (ORDER BY numero_candidato) AS id_dim_ballot
    FROM (SELECT DISTINCT numero_candidato FROM votes WHERE numero_candidato IS NOT NULL)
)
SELECT id_dim_place, id_dim_race, id_dim_ballot, n AS qtde_votos
FROM counted_votes
LEFT JOIN (
    SELECT cod_mun_tse, num_zona, num_secao, max(id) AS id_dim_place FROM places GROUP BY ALL
) USING (cod_mun_tse, num_zona, num_secao)
LEFT JOIN (
    SELECT ano_eleicao, num_turno, sigla_ue, codigo_cargo, max(id) AS id_dim_race
    FROM races
    GROUP BY ALL
) USING (ano_eleicao, num_turno, sigla_ue, codigo_cargo)
LEFT JOIN ballots USING (numero_candidato)
