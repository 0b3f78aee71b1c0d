-- uses: counted_votes
WITH seen AS (
    SELECT ano_eleicao, num_turno, codigo_cargo, uf, n % 10 AS digit, count(*) AS times
    FROM (SELECT DISTINCT * FROM counted_votes)
    WHERE n >= 20 AND num_turno || uf IS NOT NULL
    GROUP BY ALL
), digits AS (
    SELECT *, unnest(range(10)) AS digit
    FROM (
        SELECT * EXCLUDE (digit, times), sum(times)::BIGINT AS observations FROM seen GROUP BY ALL
    )
)
SELECT
    ano_eleicao, num_turno, codigo_cargo, uf, observations,
    sum(pow(coalesce(times, 0) - observations / 10, 2) / (observations / 10)) AS chi_square,
    first(digit ORDER BY times DESC NULLS LAST, digit)::INTEGER AS top_digit,
    observations >= 50 AND chi_square > 21.666 AS suspicious
FROM digits
NATURAL LEFT JOIN seen
GROUP BY ano_eleicao, num_turno, codigo_cargo, uf, observations
