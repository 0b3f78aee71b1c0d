-- uses: counted_votes
SELECT
    ano_eleicao, num_turno, cod_mun_tse, num_zona, num_secao,
    count(*) AS offices,
    first(codigo_cargo ORDER BY turnout, codigo_cargo) AS low_office,
    min(turnout) AS low_turnout,
    first(codigo_cargo ORDER BY turnout DESC, codigo_cargo) AS high_office,
    max(turnout) AS high_turnout
FROM (
    SELECT
        ano_eleicao, num_turno, cod_mun_tse, num_zona, num_secao, codigo_cargo,
        coalesce(sum(n), 0)::BIGINT AS turnout
    FROM counted_votes
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT turnout) > 1
