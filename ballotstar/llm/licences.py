"""Detect licence notices in documents using the Dice coefficient over word bigrams.

A notice is a small part of a document, so every range of consecutive lines is a candidate passage.
Two sets can only reach a coefficient ``t`` if the smaller is at least ``t / (2 - t)`` times the
size of the larger. This size filter first prunes templates that share too few bigrams with the
document, then passages that are too short or too long for a template. The scan needs no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.arrays import evaluate_once
from ballotstar.llm.columns import positions, text_or_empty
from ballotstar.llm.licence_notices import COMMON_NOTICES

# Templates are embedded in the query plan sent to every task, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 5_000_000

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_TEMPLATES_SCHEMA = "array<struct<licence: string, bigrams: array<bigint>>>"


def scan_licences(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = COMMON_NOTICES,
    min_percent: int = 80,
) -> DataFrame:
    """Find passages that match ``notices`` with a Dice coefficient of at least ``min_percent``.

    Texts and notices are lowercased and tokenised into alphanumeric terms, with "licence"
    normalised to "license". The size filter also caps a passage's length, including repeated terms.

    Returns:
        One row per input row with ``doc_id``, the best ``licence`` and its ``dice`` score (both
        null if nothing matches), and all ``matches`` from best to worst. Each match has
        ``licence``, ``dice`` and the zero-based ``first_line`` and ``last_line``. Matches that
        overlap a better match are dropped. Ties are broken by earliest passage, then shortest
        passage, then smallest licence identifier.

    Null or empty texts have no matches, and long texts are never truncated. Duplicate rows and rows
    with null ids are scanned like any other. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    templates = _build_templates(docs.sparkSession, notices)
    normalised_df = docs.select(
        "doc_id", _normalise_text(text_or_empty()).alias("text")
    )
    matches = evaluate_once(
        F.col("text"), lambda text: _find_matches(text, templates, min_percent)
    )
    # Wrap the matches in a generator so Spark doesn't recompute them for each downstream reference.
    matches_df = normalised_df.select(
        "doc_id", F.explode(F.array(matches)).alias("matches")
    )
    best_match = F.get("matches", 0)
    return matches_df.select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _hash_bigrams(terms: Column) -> Column:
    def hash_adjacent_pairs(words: Column) -> Column:
        starts = positions(F.size(words) - 1)
        return F.transform(starts, lambda i: F.xxhash64(words[i], words[i + 1]))

    return evaluate_once(terms, hash_adjacent_pairs)


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> Column:
    """Build a constant array of templates, preprocessing notices the same way as documents."""
    notice_pairs = [
        (licence, text) for licence, texts in notices.items() for text in texts
    ]
    if not 0 < sum(len(text) for _, text in notice_pairs) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the notices must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )

    def to_template(notice: Column) -> Column:
        bigrams = F.array_distinct(
            _hash_bigrams(_extract_terms(_normalise_text(notice[1])))
        )
        return F.struct(notice[0].alias("licence"), bigrams.alias("bigrams"))

    templates = F.transform(
        F.lit([list(notice) for notice in notice_pairs]), to_template
    )
    non_empty = F.filter(templates, lambda template: F.size(template["bigrams"]) > 0)
    return F.from_json(
        F.lit(spark.range(1).select(F.to_json(non_empty)).first()[0]), _TEMPLATES_SCHEMA
    )


def _passes_size_filter(smaller: Column, larger: Column, min_percent: int) -> Column:
    """Check whether sets of these sizes can reach a Dice coefficient of ``min_percent``."""
    return (200 - min_percent) * smaller.cast("long") >= min_percent * larger.cast(
        "long"
    )


def _find_matches(text: Column, templates: Column, min_percent: int) -> Column:
    """Match the lines of ``text`` against the templates that share enough bigrams with it."""

    def filter_templates(doc_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            def has_enough(bigrams: Column) -> Column:
                return _passes_size_filter(
                    F.size(bigrams), F.size(template["bigrams"]), min_percent
                )

            return has_enough(doc_bigrams) & has_enough(
                F.array_intersect(template["bigrams"], doc_bigrams)
            )

        return F.filter(templates, is_candidate)

    def match_templates(candidates: Column) -> Column:
        def match_lines(lines: Column) -> Column:
            return F.flatten(
                F.transform(
                    candidates,
                    lambda template: _find_matching_passages(
                        lines, template, min_percent
                    ),
                )
            )

        lines = F.transform(F.split(text, "\n"), _extract_terms)
        return evaluate_once(F.when(F.size(candidates) > 0, lines), match_lines)

    vocabulary = F.array_distinct(F.flatten(templates["bigrams"]))
    candidates = evaluate_once(
        F.array_intersect(vocabulary, _hash_bigrams(_extract_terms(text))),
        filter_templates,
    )
    return evaluate_once(
        F.sort_array(evaluate_once(candidates, match_templates)),
        _drop_overlapping_matches,
    )


def _find_matching_passages(
    lines: Column, template: Column, min_percent: int
) -> Column:
    """Return the passages that match ``template``, given ``lines`` as arrays of terms."""
    template_bigrams = template["bigrams"]
    template_size = F.size(template["bigrams"])
    max_terms = (template_size * (200 - min_percent) / min_percent).cast("int") + 1

    def dice(bigrams: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(bigrams, template_bigrams))
            / (F.size(bigrams) + template_size)
        )

    def dice_if_long_enough(terms: Column) -> Column:
        score = evaluate_once(F.array_distinct(_hash_bigrams(terms)), dice)
        return F.when(
            _passes_size_filter(F.size(terms) - 1, template_size, min_percent), score
        )

    def score_passage(first: Column, last: Column) -> Column:
        terms = F.flatten(F.slice(lines, first + 1, last - first + 1))
        return F.struct(
            (-evaluate_once(terms, dice_if_long_enough)).alias("rank"),
            first.alias("first_line"),
            last.alias("last_line"),
            template["licence"].alias("licence"),
        )

    def limit_to_max_terms(line_numbers: Column) -> Column:
        """Return the longest prefix of ``line_numbers`` with at most ``max_terms`` terms."""

        def add_line(acc: Column, line: Column) -> Column:
            num_terms = acc["terms"] + F.size(lines[line])
            num_lines = acc["fitting"] + (num_terms <= max_terms).cast("int")
            return F.struct(num_lines.alias("fitting"), num_terms.alias("terms"))

        initial = F.struct(F.lit(0).alias("fitting"), F.lit(0).alias("terms"))
        return F.slice(
            line_numbers, 1, F.aggregate(line_numbers, initial, add_line)["fitting"]
        )

    def score_all_passages(non_empty_lines: Column) -> Column:
        def score_passages_from(first: Column, i: Column) -> Column:
            last_lines = evaluate_once(
                F.slice(non_empty_lines, i + 1, max_terms), limit_to_max_terms
            )
            return F.transform(last_lines, lambda last: score_passage(first, last))

        return F.flatten(F.transform(non_empty_lines, score_passages_from))

    non_empty_lines = F.filter(
        positions(F.size(lines)), lambda line: F.size(lines[line]) > 0
    )
    return F.filter(
        evaluate_once(non_empty_lines, score_all_passages),
        lambda passage: -passage["rank"] >= min_percent / 100,
    )


def _drop_overlapping_matches(ranked: Column) -> Column:
    """Drop matches that share a line with a higher-ranked match. ``ranked`` is sorted best first."""

    def expand_to_lines(match: Column, index: Column) -> Column:
        lines = F.sequence(match["first_line"], match["last_line"])
        return F.transform(
            lines, lambda line: F.struct(line.alias("line"), index.alias("place"))
        )

    def find_overlaps(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: entry["line"] == F.get(entries, i - 1)["line"]
        )

    def format_match(index: Column) -> Column:
        match = ranked[index]
        return F.struct(
            match["licence"].alias("licence"),
            (-match["rank"]).alias("dice"),
            match["first_line"].alias("first_line"),
            match["last_line"].alias("last_line"),
        )

    overlapping_idx = evaluate_once(
        F.sort_array(F.flatten(F.transform(ranked, expand_to_lines))), find_overlaps
    )["place"]
    return F.transform(
        F.array_except(positions(F.size(ranked)), overlapping_idx), format_match
    )
