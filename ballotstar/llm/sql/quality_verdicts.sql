-- uses: document_words
WITH windows AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM document_words
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) t(step)
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        [lang, source] AS own_group,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(coalesce(text, ''), '\p{Lu}')) AS n_capitals,
        [
            line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM document_words
    LEFT JOIN repeats USING (doc_id)
), based AS (
    SELECT
        *,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM measured
), signals AS (
    SELECT
        doc_id,
        own_group,
        unnest(['word_length', 'symbols', 'capitals', 'duplicate_lines', 'repeated_phrases']) AS signal,
        unnest([0.6, 0.05, 0.08, 0.15, 0.15]::DOUBLE[]) AS least_spread,
        unnest([
            word_chars / n_words, n_symbols / n_words, n_capitals / word_chars,
            n_dup_lines / len(lines), n_repeat_words / n_words
        ]) AS value
    FROM based
    WHERE NOT base_failed
), scoped AS (
    SELECT
        *,
        own_group[1:depth] AS scope,
        2 * pow(1.02, ceil(ln(least(greatest(value, 1e-6), 1e6)) / ln(1.02))) / 2.02 AS sketched
    FROM signals, range(3) t(depth)
), quartiles AS (
    SELECT scope, signal, quantile_disc(sketched, 0.25) AS low, quantile_disc(sketched, 0.75) AS high
    FROM scoped
    GROUP BY scope, signal
    HAVING count(*) >= 50 OR len(scope) = 0
), crossed AS (
    SELECT doc_id, string_agg(signal, ',' ORDER BY signal) AS outliers
    FROM (
        SELECT *, 3 * greatest(high - low, least_spread) AS reach
        FROM scoped JOIN quartiles USING (scope, signal)
        QUALIFY depth = max(depth) OVER (PARTITION BY doc_id)
    )
    WHERE value > high + reach OR (signal = 'word_length' AND value < low - reach)
    GROUP BY doc_id
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND outliers IS NULL AS kept,
    coalesce(outliers, '') AS outliers
FROM based
LEFT JOIN crossed USING (doc_id)
