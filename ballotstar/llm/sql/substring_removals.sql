-- uses: document_words
WITH placed AS (
    SELECT
        doc_id,
        generate_subscripts(words, 1) AS place,
        unnest(words) AS word,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS phrase
    FROM document_words
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeated FROM placed)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
