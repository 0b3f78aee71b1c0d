-- The vote rows with their count as a number, n, and their stamp; each null if unreadable.
SELECT
    * EXCLUDE (amount),
    CASE WHEN amount = floor(amount) THEN try_cast(amount AS BIGINT) END AS n,
    CASE
        WHEN regexp_full_match(data_geracao, '\d\d/\d\d/\d{4}')
            AND regexp_full_match(hora_geracao, '\d\d:\d\d:\d\d')
        THEN try_strptime(data_geracao || ' ' || hora_geracao, '%d/%m/%Y %H:%M:%S')
    END AS stamped_at
FROM (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(qtde_votos, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(qtde_votos AS DECIMAL(38, 18))
        END AS amount
    FROM votes
)
