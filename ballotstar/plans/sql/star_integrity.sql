-- uses: election_star
WITH members AS (
    SELECT 'dim_info_ano' AS dimension, id, true AS listed FROM candidacy_dimension
    UNION ALL
    SELECT 'dim_candidato', id, true FROM person_dimension
    UNION ALL
    SELECT 'dim_votacao', id, true FROM vote_total_dimension
), uses AS (
    SELECT foreign_key[4:] AS dimension, id, count(*) AS facts
    FROM election_star UNPIVOT INCLUDE NULLS (id FOR foreign_key IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    dimension,
    list(id ORDER BY id) FILTER (listed) = generate_series(1, count(listed)) AS dense,
    count(listed) AS members,
    count(*) FILTER (facts IS NULL) AS unused_members,
    coalesce(sum(facts) FILTER (id IS NULL), 0)::BIGINT AS unkeyed_facts,
    coalesce(sum(facts) FILTER (id IS NOT NULL AND listed IS NULL), 0)::BIGINT AS orphan_facts
FROM members
FULL JOIN uses USING (dimension, id)
GROUP BY dimension
