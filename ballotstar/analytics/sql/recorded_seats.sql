-- The elected ballot numbers of the proportional races.
SELECT DISTINCT ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato
FROM candidates
WHERE codigo_cargo IN ('6', '7', '8', '13') AND cod_sit_tot_turno IN ('1', '2', '3')
    AND num_turno || sigla_ue || numero_candidato IS NOT NULL
