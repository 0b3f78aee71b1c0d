-- uses: list_members
SELECT
    ano_eleicao, party_a, party_b,
    count(*) AS contests,
    count(*) FILTER (together) AS allied,
    count(DISTINCT sigla_ue) FILTER (together) AS allied_units,
    allied / contests AS alliance_rate
FROM (
    SELECT
        ano_eleicao, sigla_ue, codigo_cargo, a.party AS party_a, b.party AS party_b,
        bool_or(a.sequencial_coligacao = b.sequencial_coligacao) AS together
    FROM list_members a
    JOIN list_members b USING (ano_eleicao, sigla_ue, codigo_cargo)
    WHERE a.party < b.party
    GROUP BY ALL
)
GROUP BY ano_eleicao, party_a, party_b
