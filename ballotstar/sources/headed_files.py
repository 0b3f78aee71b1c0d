"""Read compressed or uncompressed CSV files whose headers may differ from file to file.

Spark's CSV reader maps fields to columns by position, so each file's header is read first and
files are grouped by layout, with one scan per group.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import closing
from dataclasses import replace
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.text import null_if_token
from ballotstar.operators.concurrency import map_concurrently
from ballotstar.operators.relational import union_all
from ballotstar.sources.bodies import has_unclosed_quote, record_error
from ballotstar.sources.files import read_lines
from ballotstar.sources.formats import GZIP_CSV, DelimitedText


class DelimitedFileReader:
    """Reads the files under ``paths``, matching columns by name regardless of case and order.

    If a header contains duplicate names, the first occurrence is used.

    An uncompressed file is splittable unless one of its values contains a line break. Detecting
    this takes an extra scan, which is skipped when ``text.multi_line`` is false.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], text: DelimitedText = GZIP_CSV
    ):
        self._spark, self._text = spark, text
        files = sorted(spark.read.text(list(paths)).inputFiles())
        unsplittable_files = self._with_line_breaks(files) if text.multi_line else set()
        self._layouts: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
        for file, header in zip(files, map_concurrently(spark, self._header, files)):
            if header:
                self._layouts[header, file in unsplittable_files].append(file)

    @property
    def columns(self) -> list[str]:
        """The distinct column names across all headers, in the case of their first occurrence."""
        canonical_names = {}
        for header, _ in self._layouts:
            for name in header:
                canonical_names.setdefault(name.lower(), name)
        return list(canonical_names.values())

    def read(self) -> DataFrame:
        """Read all ``columns`` as strings, failing on a record with more fields than its header."""
        value_cols = [f"value_{index}" for index in range(len(self.columns))]
        parse_error = F.raise_error(
            F.format_string("%s in %s at %s", "fault", "file", "field_0")
        )
        is_valid = F.when(F.isnull("fault"), True).otherwise(parse_error)
        return (
            self._records(self.columns)
            .filter(is_valid)
            .select(*value_cols)
            .toDF(*self.columns)
        )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return each record's source ``file``, parse error (``fault``, or null) and ``columns``.

        A value is null if its column is not in the header, the record has too few fields, or the
        field is a missing-value token. ``first_field`` and the raw ``content`` are included to help
        diagnose malformed records.
        """
        return self._records(columns).toDF(
            "file", "fault", "first_field", "content", *columns
        )

    def _records(self, columns: Sequence[str]) -> DataFrame:
        layouts = self._layouts or {(("",), False): []}
        return union_all(
            self._scan(files, *layout, columns) for layout, files in layouts.items()
        )

    def _scan(
        self,
        files: list[str],
        header: Sequence[str],
        multi_line: bool,
        columns: Sequence[str],
    ) -> DataFrame:
        fields = [f"field_{index}" for index in range(len(header))]
        field_by_name = {
            name.lower(): field for name, field in reversed(list(zip(header, fields)))
        }

        def resolve_column(name: str) -> Column:
            if name.lower() not in field_by_name:
                return F.lit(None).cast("string")
            return null_if_token(F.col(field_by_name[name.lower()]), self._text.missing)

        # Disable column pruning: Spark only fills the corrupt record column on a field count
        # mismatch if it parses all fields.
        reader = replace(self._text, multi_line=multi_line).reader(self._spark)
        df = reader.options(
            columnNameOfCorruptRecord="content", columnPruning=False
        ).csv(
            list(map(_escape_glob_path, files)),
            ", ".join(f"{c} string" for c in [*fields, "content"]),
        )
        return df.select(
            F.col("_metadata.file_name").alias("file"),
            record_error(self._as_standard("content"), F.lit(len(header))).alias(
                "fault"
            ),
            fields[0],
            "content",
            *(
                resolve_column(name).alias(f"value_{index}")
                for index, name in enumerate(columns)
            ),
        )

    def _header(self, file: str) -> tuple[str, ...]:
        with closing(read_lines(self._spark, unquote(file))) as lines:
            non_blank_lines = filter(
                str.strip, (line.removeprefix("\ufeff") for line in lines)
            )
            records = csv.reader(
                non_blank_lines,
                delimiter=self._text.separator,
                quotechar=self._text.quote,
            )
            return tuple(next(records, ()))

    def _with_line_breaks(self, files: list[str]) -> set[str]:
        """Return the unsplittable files: all gzip files, and any with a quoted line break."""
        non_gzip_paths = [
            _escape_glob_path(file) for file in files if not file.endswith(".gz")
        ]
        unclosed_quote_df = self._spark.read.text(non_gzip_paths).filter(
            has_unclosed_quote(self._as_standard("value"))
        )
        path_rows = unclosed_quote_df.select("_metadata.file_path").distinct().collect()
        multi_line_paths = {urlsplit(file).path for (file,) in path_rows}
        return {
            file
            for file in files
            if file.endswith(".gz") or urlsplit(file).path in multi_line_paths
        }

    def _as_standard(self, line_col: str) -> Column:
        """Normalize the separator and quote to a comma and a double quote, for counting fields."""
        dialect_chars = self._text.separator + self._text.quote
        return (
            F.col(line_col)
            if dialect_chars == ',"'
            else F.translate(line_col, dialect_chars + ',"', ',"__')
        )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters so that it is read as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
