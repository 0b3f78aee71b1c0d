-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT
        doc_id,
        translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT
            doc_id,
            unnest([
                array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
            ]) AS phrase
        FROM document_words
        WHERE len(words) > 0
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON reached = links.doc_id
)
SELECT
    doc_id,
    coalesce(any_value(n_shingles), 0) AS n_shingles,
    min(reached) AS component_id,
    min(reached) = doc_id AS kept
FROM reachable
LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM sized) USING (doc_id)
GROUP BY doc_id
