-- uses: person_runs
WITH years AS (
    SELECT *, count(*) FILTER (won) OVER (PARTITION BY person ORDER BY y) AS wins_so_far
    FROM (SELECT person, y, bool_or(won) AS won FROM person_runs GROUP BY ALL)
), streaks AS (
    SELECT person, max(losses)::INTEGER AS losing_streak
    FROM (SELECT person, wins_so_far, count(*) FILTER (NOT won) AS losses FROM years GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    person,
    count(*) AS runs,
    count(*) FILTER (won) AS wins,
    min(y) AS first_year,
    max(y) AS last_year,
    min(y) FILTER (won) AS first_win_year,
    string_agg(codigo_cargo, '>' ORDER BY y, codigo_cargo) AS career,
    losing_streak
FROM person_runs
NATURAL JOIN streaks
GROUP BY ALL
