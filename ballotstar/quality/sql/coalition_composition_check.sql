WITH declared AS (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, sequencial_coligacao,
        upper(trim(unnest(string_split(composicao_coligacao, '/')), ' ')) AS party
    FROM coalitions
), listed AS (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, sequencial_coligacao,
        upper(trim(sigla_partido, ' ')) AS party
    FROM coalitions
)
SELECT *
FROM (
    SELECT *, 'no_ticket' AS problem FROM (FROM declared EXCEPT FROM listed)
    UNION ALL
    SELECT *, 'undeclared' FROM (FROM listed EXCEPT FROM declared)
)
WHERE party <> '' AND num_turno || sigla_ue || sequencial_coligacao IS NOT NULL
