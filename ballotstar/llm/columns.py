"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def id_and_text_columns() -> list[Column]:
    """Return ``doc_id`` and ``text`` with the exact names and types that batch functions expect."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    ]


def words(text: Column) -> Column:
    """Split ``text`` into an ordered array of words, without normalising them."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with duplicate or null ids."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def positions(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)
