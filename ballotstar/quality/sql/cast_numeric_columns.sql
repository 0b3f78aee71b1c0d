WITH cells AS (
    SELECT 'votes' AS table_name, *
    FROM votes UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'candidates', *
    FROM candidates UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'coalitions', *
    FROM coalitions UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
), parsed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN written::DOUBLE
        END AS amount
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (written IS NULL) AS null_values,
    count(amount) AS number_values,
    count(*) FILTER (written IS NOT NULL AND amount IS NULL) AS other_values,
    other_values = 0 AS converted,
    if(converted, min(amount), NULL) AS min_value,
    if(converted, max(amount), NULL) AS max_value
FROM parsed
GROUP BY table_name, column_name
