WITH candidacies AS (
    SELECT
        ano_eleicao, sigla_ue, codigo_cargo, numero_candidato, cpf_candidato,
        max(codigo_sexo) AS codigo_sexo,
        max(cod_grau_instrucao) AS cod_grau_instrucao,
        bool_or(cod_sit_tot_turno IN ('1', '2', '3')) AS won,
        max(try_cast(idade_data_eleicao AS INTEGER)) FILTER (
            regexp_full_match(idade_data_eleicao, '\d+')
            AND try_cast(idade_data_eleicao AS INTEGER) BETWEEN 18 AND 110
        ) AS age
    FROM candidates
    GROUP BY ALL
)
SELECT
    grouping(ano_eleicao, codigo_cargo, codigo_sexo, cod_grau_instrucao)::INTEGER AS rolled_up,
    ano_eleicao, codigo_cargo, codigo_sexo, cod_grau_instrucao,
    count(*) AS candidacies,
    count(*) FILTER (won) AS elected,
    avg(age) AS mean_age
FROM candidacies
GROUP BY CUBE (ano_eleicao, codigo_cargo, codigo_sexo, cod_grau_instrucao)
HAVING count(*) > 0
