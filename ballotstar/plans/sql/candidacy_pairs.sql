-- Every national sum beside each listing of its number, or alone if there is none.
-- uses: national_sums, padded_candidates
SELECT
    c.* REPLACE (
        v.ano_eleicao AS ano_eleicao, v.num_turno AS num_turno, v.sigla_ue AS sigla_ue,
        v.codigo_cargo AS codigo_cargo, v.numero_candidato AS numero_candidato,
        v.descricao_eleicao AS descricao_eleicao, v.descricao_cargo AS descricao_cargo
    ),
    v.qtde_votos
FROM national_sums v
LEFT JOIN padded_candidates c
    ON v.ano_eleicao = c.ano_eleicao AND v.codigo_cargo = c.codigo_cargo
    AND v.num_turno IS NOT DISTINCT FROM c.num_turno
    AND v.sigla_ue IS NOT DISTINCT FROM c.sigla_ue
    AND v.numero_candidato IS NOT DISTINCT FROM c.numero_candidato
