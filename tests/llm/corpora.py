"""Builders for small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "group",
        "size",
        "kept",
        "score",
        "start",
        "ids",
        "spans",
        "n_words",
    ),
    *(
        "component",
        "weight",
        "label",
        "matches",
        "draw",
        "copies",
        "measures",
        "starts",
        "rank",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(chance: random.Random, count: int, vocabulary: int = 5000) -> str:
    """Generate ``count`` random words of two to eight letters."""
    word_ids = (str(chance.randrange(vocabulary)) for _ in range(count))
    syllables = dict(zip("0123456789", "ba ce di fo gu ha je ki lo mu".split()))
    return " ".join(word_id.translate(str.maketrans(syllables)) for word_id in word_ids)


def make_edge_case_rows(first_id: int = 9000, long_words: int = 30_000) -> list[tuple]:
    """Build rows with null, empty, blank, Unicode and very long texts, a duplicate and null ids."""
    rng = random.Random(first_id)
    duplicate_text = prose(rng, 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "É\u00a0é \x1f 𝒜\0b\u2028c",
        prose(rng, long_words),
    ]
    return [
        *enumerate(texts, first_id),
        *[(-1, duplicate_text)] * 2,
        (None, prose(rng, 70)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (id, text[, lang, source]) rows, adding conflicting column names."""
    df = make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows) -> list[tuple]:
    """Sort ``rows`` in the same order as ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
