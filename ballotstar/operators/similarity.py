"""String similarity join that finds all pairs within edit distance 2 without a cross join.

Split the shorter of two strings into segments. Two edits can affect at most two segments, so all
the others appear in the longer string, shifted by at most one position. Each string therefore gets
a signature for every way of omitting two segments, and only strings that share a signature are
compared. This is the partition filter of Li, Deng, Wang and Feng, "Pass-Join" (2011), with more
segments than edits so that a common first name alone does not produce a candidate pair.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.operators.joins import join_on

# Maps a minimum block size to the number of segments per string. More segments produce more
# signatures per string, but each covers more characters and yields fewer false positives.
SEGMENTS_BY_BLOCK_SIZE = {2: 2, 16: 4, 20_000: 8}


def find_similar_text_pairs(
    df: DataFrame,
    blocking_cols: Sequence[str],
    text_col: str,
    segments_by_block_size: Mapping[int, int] = SEGMENTS_BY_BLOCK_SIZE,
) -> DataFrame:
    """Find all unique pairs of different strings in the same block within edit distance 2.

    Returns ``blocking_cols``, ``text_a``, ``text_b`` and their Levenshtein ``distance``. The
    segment count only affects performance; any count of two or more finds every pair.
    """
    texts_df = (
        df.select(*blocking_cols, F.col(text_col).alias("text"))
        .filter(all_not_null(*blocking_cols, "text"))
        .distinct()
    )
    num_segments = F.lit(None)
    for min_block_size, count in sorted(segments_by_block_size.items()):
        num_segments = F.when(F.count("*") >= min_block_size, count).otherwise(
            num_segments
        )
    texts_df = join_on(
        texts_df,
        texts_df.groupBy(*blocking_cols).agg(num_segments.alias("pieces")),
        blocking_cols,
    )

    all_specs = {
        count: list(_generate_signature_specs(count))
        for count in segments_by_block_size.values()
    }
    unshifted_specs = {
        count: [spec for spec in specs if spec.extra == spec.shift == 0]
        for count, specs in all_specs.items()
    }
    shorter_df = _compute_signatures(texts_df, unshifted_specs).withColumnRenamed(
        "text", "text_a"
    )
    longer_df = _compute_signatures(texts_df, all_specs).withColumnRenamed(
        "text", "text_b"
    )
    text_a, text_b = F.col("text_a"), F.col("text_b")
    return (
        # Force a sort-merge join: Spark underestimates the exploded size and might broadcast it.
        longer_df.join(shorter_df.hint("merge"), ["signature", *blocking_cols])
        .filter((F.length(text_a) < F.length(text_b)) | (text_a < text_b))
        .select(
            *blocking_cols,
            text_a,
            text_b,
            F.levenshtein(text_a, text_b, 2).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )


def find_similar_entity_pairs(
    df: DataFrame, blocking_cols: Sequence[str], text_col: str, entity_col: str
) -> DataFrame:
    """Find all pairs of different entities with strings in the same block within edit distance 2.

    Returns ``<entity_col>_a``, the greater ``<entity_col>_b`` and the minimum ``distance`` between
    their strings, including exact matches. Strings are deduplicated before comparison, regardless
    of how many entities share them.
    """
    left_df = df.select(
        *blocking_cols, F.col(text_col).alias("text_a"), F.col(entity_col).alias("a")
    ).distinct()
    right_df = left_df.withColumnsRenamed({"text_a": "text_b", "a": "b"})
    exact_matches_df = (
        left_df.groupBy(*blocking_cols, "text_a")
        .count()
        .filter(F.col("count") > 1)
        .select(
            *blocking_cols,
            "text_a",
            F.col("text_a").alias("text_b"),
            F.lit(0).alias("distance"),
        )
    )
    pairs_df = find_similar_text_pairs(df, blocking_cols, text_col).unionByName(
        exact_matches_df
    )
    pairs_df = join_on(pairs_df, left_df, [*blocking_cols, "text_a"], "inner")
    return (
        join_on(pairs_df, right_df, [*blocking_cols, "text_b"], "inner")
        .filter(F.col("a") != F.col("b"))
        .groupBy(
            F.least("a", "b").alias(f"{entity_col}_a"),
            F.greatest("a", "b").alias(f"{entity_col}_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


class _SignatureSpec(NamedTuple):
    """An alignment of a string's segments within a string that is ``extra`` characters longer.

    Segments ``first`` and ``second`` are omitted, and those between them are offset by ``shift``.
    """

    extra: int
    first: int
    second: int
    shift: int


def _generate_signature_specs(num_segments: int) -> Iterator[_SignatureSpec]:
    for length_diff, (first, second) in product(
        (0, 1, 2), combinations(range(num_segments), 2)
    ):
        # The first edit causes the shift; the second must cover the remaining length difference.
        for shift in range(length_diff - 1, 2) if second > first + 1 else (0,):
            yield _SignatureSpec(length_diff, first, second, shift)


def _compute_signatures(
    texts_df: DataFrame, specs: Mapping[int, Sequence[_SignatureSpec]]
) -> DataFrame:
    """Hash each string with two segments omitted, once per spec for its segment count."""
    length_diff, first, second, shift = (F.col("recipe")[index] for index in range(4))
    text = F.col("text")
    base_length = F.col("size") - length_diff

    def segment_start(segment_index: Column) -> Column:
        return F.floor(base_length * segment_index / F.col("pieces")).cast("int")

    prefix = F.left(text, segment_start(first))
    middle = F.substr(
        text,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right(text, base_length - segment_start(second + 1))
    specs_by_segment_count = F.from_json(
        F.lit(json.dumps(specs)), "map<string, array<array<int>>>"
    )
    return (
        texts_df.withColumn("size", F.length(text))
        .withColumn(
            "recipe", F.explode(specs_by_segment_count[F.col("pieces").cast("string")])
        )
        .withColumn(
            "signature", F.xxhash64(base_length, first, second, prefix, middle, suffix)
        )
        .drop("size", "recipe", "pieces")
    )
