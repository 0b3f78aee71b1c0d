"""Parse CSV response bodies stored in a string column, one full response per row.

Each response has its own header, so Spark's file reader, which maps columns by position, cannot be
used. Records and fields are split with regular expressions in the same stage as the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.arrays import evaluate_once
from ballotstar.functions.text import matches, null_if_token
from ballotstar.sources.formats import MISSING_TOKENS

# All quantifiers are possessive, so matching takes linear time and constant stack on any input.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


def parse_header(body: Column) -> Column:
    """Return the lowercased column names from the first record, or null if there are no records."""
    return F.transform(
        _split_raw_fields(_header(body)), lambda field: F.lower(_unquote(field))
    )


def parse_records(bodies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each ``body`` into one row per data record, mapping ``columns`` by header name.

    Other columns of ``bodies`` are passed through. Adds ``record_no`` (zero-based), ``record`` (the
    raw text), ``fault`` (the parse error, or null) and ``columns``. A value is null if the header
    lacks the column, the record has too few fields, or the field is a missing-value token.
    """
    passthrough_columns = [column for column in bodies.columns if column != "body"]
    column_names = F.array(*map(F.lit, columns)).cast("array<string>")
    positions = F.transform(
        column_names, lambda name: _field_index(F.col("header"), name)
    )
    records = F.posexplode(_records(F.col("body"))).alias("record_no", "record")
    selected_fields = evaluate_once(
        _split_raw_fields(F.col("record")),
        lambda fields: F.transform(
            "positions", lambda position: F.get(fields, position)
        ),
    )
    values = F.transform(
        F.transform(selected_fields, _unquote),
        lambda value: null_if_token(value, MISSING_TOKENS),
    )
    parsed_columns = [
        F.get("values", index).alias(name) for index, name in enumerate(columns)
    ]
    return (
        bodies.withColumn("header", parse_header(F.col("body")))
        .withColumns({"width": F.size("header"), "positions": positions})
        .select(*passthrough_columns, "width", "positions", records)
        .withColumns(
            {"fault": record_error(F.col("record"), F.col("width")), "values": values}
        )
        .select(*passthrough_columns, "record_no", "record", "fault", *parsed_columns)
    )


def validate_records(body: Column) -> Column:
    """Return an array of ``(record_no, fault, record, short)`` structs, one per data record."""

    def validate_against_header(width: Column) -> Column:
        return F.transform(
            _records(body),
            lambda record, index: F.struct(
                index.alias("record_no"),
                record_error(record, width).alias("fault"),
                record.alias("record"),
                (_field_count(record) < width).alias("short"),
            ),
        )

    return evaluate_once(_field_count(_header(body)), validate_against_header)


def _header(body: Column) -> Column:
    return F.regexp_substr(_strip_bom(body), F.lit(_RECORD_PATTERN))


def _strip_bom(body: Column) -> Column:
    return F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)


def _records(body: Column) -> Column:
    with_header = F.regexp_extract_all(_strip_bom(body), F.lit(_RECORD_PATTERN), 0)
    return F.filter(with_header, lambda _, index: index > 0)


def _split_raw_fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED_PATTERN}[^,]*+)")
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _field_index(header: Column, name: Column) -> Column:
    """Return the zero-based index of the first field called ``name``, or -1 if absent."""
    return (F.array_position(header, name) - 1).cast("int")


def _field_count(record: Column) -> Column:
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(_split_raw_fields(record))).otherwise(
        comma_count + 1
    )


def record_error(record: Column, width: Column) -> Column:
    """Return a raw record's error code given a header of ``width`` columns, or null if valid."""
    has_extra_fields = _field_count(record) > width
    return F.when(has_unclosed_quote(record), "unclosed_quote").when(
        has_extra_fields, "too_many_fields"
    )


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the last field of ``text`` has an unclosed quote."""
    return text.contains('"') & matches(
        text, f'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    quoted_content = F.regexp_extract(field, pattern, 1)
    suffix = F.regexp_extract(field, pattern, 2)
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
