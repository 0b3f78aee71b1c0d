-- uses: valid_votes
WITH cells AS (
    SELECT
        *,
        sqrt(sum(v * v) OVER (
            PARTITION BY ano_eleicao, sigla_ue, codigo_cargo, numero_candidato
        )) AS norm
    FROM (
        SELECT
            ano_eleicao, sigla_ue, codigo_cargo, numero_candidato, cod_mun_tse, num_zona, num_secao,
            sum(n) AS v
        FROM valid_votes
        WHERE num_turno = '1' AND length(numero_candidato) > 2
            AND sigla_ue || cod_mun_tse || num_zona || num_secao IS NOT NULL
        GROUP BY ALL
    )
)
SELECT DISTINCT ON (ano_eleicao, sigla_ue, numero_candidato) *
FROM (
    SELECT
        ano_eleicao, sigla_ue, f.numero_candidato,
        s.codigo_cargo AS partner_office,
        s.numero_candidato AS partner_number,
        sum(f.v * s.v) / any_value(f.norm * s.norm) AS cosine,
        count(*) AS shared_sections
    FROM cells f
    JOIN cells s USING (ano_eleicao, sigla_ue, cod_mun_tse, num_zona, num_secao)
    WHERE f.codigo_cargo = '6' AND s.codigo_cargo IN ('7', '8')
    GROUP BY ALL
)
ORDER BY round(cosine, 9) DESC, partner_office, partner_number
