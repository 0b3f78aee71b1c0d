-- uses: greatest_names, person_lookup
SELECT
    coalesce(
        stored.id,
        (SELECT coalesce(max(id), 0) FROM stored_people)
        + count(*) FILTER (stored.id IS NULL) OVER (ORDER BY num_titulo_eleitoral_candidato)
    ) AS id,
    greatest_names.*,
    CASE
        WHEN stored.id IS NULL THEN 'inserted'
        WHEN stored.nome_candidato IS DISTINCT FROM greatest_names.nome_candidato
            OR stored.nome_urna_candidato IS DISTINCT FROM greatest_names.nome_urna_candidato
        THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM greatest_names
LEFT JOIN person_lookup stored USING (num_titulo_eleitoral_candidato)
