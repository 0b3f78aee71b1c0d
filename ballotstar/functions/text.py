"""Column expressions for strings."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``; unlike ``$``, reject a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad ``text`` with zeros to ``width``, after any sign. Never truncates longer values."""
    first_char = F.substring(text, 1, 1)
    return (
        F.when(F.length(text) >= width, text)
        .when(
            first_char.isin("+", "-"),
            F.concat(first_char, F.lpad(F.substring(text, 2, width), width - 1, "0")),
        )
        .otherwise(F.lpad(text, width, "0"))
    )


def null_if_token(text: Column, tokens: Iterable[str]) -> Column:
    """Replace ``text`` with null where it exactly matches one of ``tokens``."""
    return F.when(~text.isin(list(tokens)), text)


def row_digest(columns: Iterable[str]) -> Column:
    """Hash string ``columns`` to a 32-byte SHA-256 digest to shuffle or store instead of wide rows.

    The digest distinguishes null from any string, and ``("ab", "c")`` from ``("a", "bc")``.
    """
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for comparison: strip accents, uppercase, and collapse whitespace."""

    # Only Unicode normalization needs a UDF, as Spark has no built-in expression for it.
    @F.arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    unaccented = F.regexp_replace(decompose(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.upper(unaccented), r"[ \t\r\n]+", " "))
