-- uses: counted_votes
WITH listed AS (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato,
        numero_candidato AS candidate, max(numero_partido) AS own_party
    FROM candidates
    GROUP BY ALL
), labels AS (
    SELECT DISTINCT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_partido AS numero_candidato,
        numero_partido AS label_party
    FROM coalitions
), tickets AS (
    SELECT
        ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_partido AS party,
        max(sequencial_coligacao) AS coalition
    FROM coalitions
    GROUP BY ALL
), with_party AS (
    SELECT *, coalesce(own_party, label_party) AS party
    FROM counted_votes
    LEFT JOIN listed USING (ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato)
    LEFT JOIN labels USING (ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato)
), credited AS (
    SELECT
        *, unnest([1, 2, 3]) AS political_level, unnest([candidate, party, coalition]) AS group_code
    FROM with_party
    LEFT JOIN tickets USING (ano_eleicao, num_turno, sigla_ue, codigo_cargo, party)
)
SELECT
    political_level, ano_eleicao, num_turno, sigla_ue, codigo_cargo, group_code,
    coalesce(sum(n), 0)::BIGINT AS qtde_votos
FROM credited
GROUP BY ALL
