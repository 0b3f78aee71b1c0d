-- uses: list_members
WITH RECURSIVE alliances AS (
    SELECT list(DISTINCT party ORDER BY party) AS roster
    FROM list_members
    GROUP BY ano_eleicao, sigla_ue, codigo_cargo, sequencial_coligacao
    HAVING len(roster) > 1
), subsets AS (
    SELECT []::VARCHAR[] AS chosen, roster AS remaining FROM alliances
    UNION ALL
    SELECT list_append(chosen, remaining[i]), remaining[i + 1:]
    FROM (SELECT *, generate_subscripts(remaining, 1) AS i FROM subsets)
)
SELECT
    array_to_string(chosen, ',') AS parties,
    len(chosen)::INTEGER AS set_size,
    count(*) AS alliances,
    count(*) / (SELECT count(*) FROM alliances) AS support
FROM subsets
WHERE len(chosen) > 1
GROUP BY chosen
HAVING count(*) >= 2 AND 100 * count(*) >= (SELECT count(*) FROM alliances)
