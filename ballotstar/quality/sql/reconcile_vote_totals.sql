-- uses: counted_votes, complete_candidacies
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN complete > 0 AND descricao_eleicao || descricao_cargo IS NOT NULL THEN 'kept'
            WHEN listings > 0 THEN 'incomplete'
            WHEN numero_candidato IN ('95', '96', '97') THEN 'blank_void'
            WHEN regexp_full_match(numero_candidato, '\d\d') THEN 'party_label'
            ELSE 'unmatched'
        END AS fate
    FROM counted_votes
    NATURAL LEFT JOIN (
        SELECT
            ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, count(*) AS listings
        FROM candidates
        GROUP BY ALL
    )
    NATURAL LEFT JOIN (
        SELECT
            ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato, count(*) AS complete
        FROM complete_candidacies
        GROUP BY ALL
    )
)
SELECT
    ano_eleicao, num_turno, sigla_ue, codigo_cargo,
    coalesce(sum(n), 0)::BIGINT AS total,
    coalesce(sum(n) FILTER (fate = 'kept'), 0)::BIGINT AS kept,
    coalesce(sum(n) FILTER (fate = 'incomplete'), 0)::BIGINT AS incomplete,
    coalesce(sum(n) FILTER (fate = 'blank_void'), 0)::BIGINT AS blank_void,
    coalesce(sum(n) FILTER (fate = 'party_label'), 0)::BIGINT AS party_label,
    coalesce(sum(n) FILTER (fate = 'unmatched'), 0)::BIGINT AS unmatched,
    coalesce(sum(n * (complete - 1)) FILTER (fate = 'kept'), 0)::BIGINT AS doubled
FROM judged
GROUP BY ALL
