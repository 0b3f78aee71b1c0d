-- uses: padded_candidates
WITH RECURSIVE listings AS (
    SELECT DISTINCT
        CASE
            WHEN regexp_full_match(num_titulo_eleitoral_candidato, '\d*[1-9]\d*')
            THEN 'voter:' || num_titulo_eleitoral_candidato
        END AS voter,
        CASE
            WHEN regexp_full_match(cpf_candidato, '\d*[1-9]\d*')
            THEN 'taxpayer:' || repeat('0', 11 - length(cpf_candidato)) || cpf_candidato
        END AS taxpayer
    FROM padded_candidates
), links AS (
    SELECT voter AS one, taxpayer AS other FROM listings
    UNION
    SELECT taxpayer, voter FROM listings
), reach AS (
    SELECT one AS node, one AS reached FROM links WHERE one IS NOT NULL
    UNION
    SELECT node, other FROM reach JOIN links ON one = reached WHERE other IS NOT NULL
)
SELECT
    split_part(node, ':', 1) AS kind,
    split_part(node, ':', 2) AS identifier,
    min(reached) AS cluster_id,
    count(DISTINCT reached) AS cluster_size
FROM reach
GROUP BY node
