-- The 40 regular slices.
SELECT ano_eleicao, unnest(offices) AS codigo_cargo, is_general
FROM (
    SELECT
        unnest(['1998', '2002', '2006', '2010', '2014']) AS ano_eleicao,
        ['1', '3', '5', '6', '7', '8'] AS offices,
        true AS is_general
    UNION ALL
    SELECT unnest(['2000', '2004', '2008', '2012', '2016']), ['11', '13'], false
)
