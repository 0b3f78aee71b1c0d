"""Removing runs of lines that the corpus has shown before, in SQL functions only.

Only hashes and positions are compared across the corpus. They are combined within each task first,
so a window that a third of all documents share costs one row per task. The texts are shuffled once,
to meet the positions that they lose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.arrays import evaluate_once
from ballotstar.llm.columns import WORD_PATTERN, positions, row_key, row_struct
from ballotstar.llm.execution import hint_shuffle_hash, stage
from ballotstar.operators.joins import join_on

_DOCUMENT_KEY = ["doc_id", "row_key"]
# Two hashes, since 64 bits would collide among the windows of a large corpus.
_WINDOW_HASH_COLUMNS = ["high", "low"]


def deduplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Each row's ``doc_id``, ``n_lines``, ``n_removed`` and what is left of its ``text``.

    Lines end at a line feed and are compared exactly. Of all places where the same ``window``
    consecutive lines stand, the first by id and position stays; every line that a later one covers
    goes, also within one document. Windows are judged on the input, and those without any word are
    left alone.

    A null text has no lines and stays null, and a text shorter than a window stays as it is. Texts
    of any length are treated whole. Null ids come last, and different texts of one id are ordered
    by their hash. Rows that agree in id and text are one document and get the same result. Other
    columns are ignored, and an empty table gives no rows.
    """
    return _remove_duplicate_windows(docs, window).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` with the texts of ``deduplicate_lines``, less the rows that lost all their words."""
    cleaned = _remove_duplicate_windows(docs, window, row_struct())
    remaining = cleaned.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    row = F.col("row").withField("text", F.col("text"))
    return remaining.select(row.alias("row")).select("row.*")


def _remove_duplicate_windows(
    docs: DataFrame, window: int, *carried: Column
) -> DataFrame:
    if window < 1:
        raise ValueError("a window must hold at least one line")
    keyed = docs.select(
        F.col("doc_id").alias("doc_id"),
        row_key(),
        *(carried or [F.col("text").alias("text")]),
    )
    text = F.col("row.text" if carried else "text")
    starts = F.col("starts")
    lines = F.split(text, "\n")
    covered = F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + window - 1))
        )
    )

    def uncovered(all_lines: Column) -> Column:
        kept = F.array_except(positions(F.size(all_lines)), covered)
        return F.array_join(
            F.transform(kept, lambda position: all_lines[position]), "\n"
        )

    repeats = hint_shuffle_hash(_find_duplicate_windows(docs, window))
    return join_on(keyed, repeats, _DOCUMENT_KEY, nulls_match=True).withColumns(
        {
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
            "n_removed": F.coalesce(F.array_size(covered), F.lit(0)).cast("long"),
            "text": F.when(starts.isNull(), text).otherwise(
                evaluate_once(lines, uncovered)
            ),
        }
    )


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Each document that repeats a window, with the ``starts`` of all windows that it repeats."""

    def hashed(lines: Column) -> Column:
        def entry(start: Column) -> Column:
            run = F.slice(lines, start + 1, window)
            return F.struct(
                start.alias("start"),
                *(
                    F.xxhash64(F.lit(name), run).alias(name)
                    for name in _WINDOW_HASH_COLUMNS
                ),
                F.exists(run, lambda line: line.rlike(WORD_PATTERN)).alias("worded"),
            )

        return F.transform(positions(F.size(lines) - window + 1), entry)

    keyed = docs.select(F.col("doc_id").alias("doc_id"), row_key(), "text")
    entries = F.inline(evaluate_once(F.split("text", "\n"), hashed))
    windows = stage(
        keyed.select(*_DOCUMENT_KEY, entries).filter("worded").drop("worded")
    )

    place = F.struct(F.isnull("doc_id").alias("nameless"), *_DOCUMENT_KEY, "start")
    firsts = (
        windows.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(F.min(place).alias("first"), F.count("*").alias("places"))
        .filter("places > 1")
    )
    later = join_on(windows, firsts, _WINDOW_HASH_COLUMNS, "inner").filter(
        place != F.col("first")
    )
    return stage(
        later.groupBy(*_DOCUMENT_KEY).agg(F.collect_set("start").alias("starts"))
    )
