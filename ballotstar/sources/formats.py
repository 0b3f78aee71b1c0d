"""File formats: Parquet for stored tables, and delimited text with headers for data exchange."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ballotstar.functions.conditions import any_of
from ballotstar.functions.text import null_if_token

# Tokens that CSV producers commonly write for a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder for CSV options that cannot be disabled. Unicode reserves it for internal use.
_SENTINEL_CHAR = "\ufdd0"

_IDS_PER_TASK = 1 << 33
_MAX_TASKS = (1 << 31) - 1


@dataclass(frozen=True)
class Parquet:
    """The Parquet file format: columnar, splittable and typed."""

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new directory."""
        df.write.partitionBy(*partition_by).parquet(path)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read ``paths`` with the given schema."""
        return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class DelimitedText:
    """UTF-8 delimited text with a header in every file and quotes escaped by doubling.

    Leading and trailing whitespace, backslashes and line breaks survive a round trip, which Spark's
    CSV defaults do not guarantee. Gzip files are not splittable, so rows per file are capped.

    Attributes:
        line_end: the record terminator. If unset, writes use LF, and reads detect the terminator
            from each file's first line ending and also normalize it to LF inside values.
        missing: tokens that are read as null. An empty unquoted field is always null.
        multi_line: whether values may contain line breaks. If not, uncompressed files are
            splittable.
    """

    separator: str = ","
    quote: str = '"'
    line_end: str | None = None
    compression: str = "gzip"
    missing: tuple[str, ...] = MISSING_TOKENS
    rows_per_file: int = 2_000_000
    multi_line: bool = True

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new directory."""
        # A null in the only column would otherwise be an empty line, which readers skip.
        quote_all = len(df.columns) == 1
        if self.line_end in (None, "\n"):
            writer = df.write.partitionBy(*partition_by)
            writer = writer.options(
                **self._dialect(), maxRecordsPerFile=self.rows_per_file
            )
            writer.csv(
                path, compression=self.compression, lineSep="\n", quoteAll=quote_all
            )
        elif partition_by:
            raise ValueError("partitioned text must end its lines with a line feed")
        else:
            fields = (self.field(F.col(name), quote_all) for name in df.columns)
            self.write_records(df.select(F.array(*fields)), df.columns, path)

    def field(self, value: Column, force_quotes: bool = False) -> Column:
        """Serialize ``value`` as a field, quoting it if needed or if ``force_quotes`` is set."""
        text = value.cast("string")
        quote = F.lit(self.quote)
        quoted_text = F.concat_ws(
            "", quote, F.replace(text, quote, F.lit(self.quote * 2)), quote
        )
        has_special_char = any_of(
            text.contains(char) for char in f"{self.separator}{self.quote}\r\n"
        )
        return F.when(
            (text == "") | has_special_char | force_quotes, quoted_text
        ).otherwise(F.concat_ws("", text))

    def write_records(
        self,
        records_df: DataFrame,
        header: Sequence[str],
        path: str,
        mode: str = "error",
    ) -> None:
        """Write a single array column of serialized ``field`` values, with ``header`` in each file.

        Bypasses Spark's CSV writer, which would also convert line feeds inside values to
        ``line_end``. There is no shuffle: each task writes its own records and starts a new file
        every ``rows_per_file`` rows.
        """
        line_end = self.line_end or "\n"
        header_line = F.concat_ws(
            self.separator, *(self.field(F.lit(name)) for name in header)
        )
        max_records = self.rows_per_file if self.rows_per_file > 0 else _IDS_PER_TASK
        header_prefix = F.when(
            F.monotonically_increasing_id() % _IDS_PER_TASK % max_records == 0,
            header_line,
        )
        line = F.concat_ws(
            line_end, header_prefix, F.array_join("fields", self.separator)
        )
        # This coalesce merges no partitions. It stops Spark from assigning IDs to the rows of a
        # local relation before distributing them across tasks.
        lines_df = records_df.toDF("fields").coalesce(_MAX_TASKS).select(line)
        writer = lines_df.write.mode(mode).option("maxRecordsPerFile", max_records)
        writer.text(path, self.compression, line_end)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read ``paths`` with the given schema, failing on a mismatched header or malformed record.

        For files with unknown or mixed headers, see ``DelimitedFileReader``.
        """
        reader = self.reader(spark).options(enforceSchema=False, mode="FAILFAST")
        return self.without_missing(reader.csv(list(paths), schema=schema))

    def read_by_position(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Map fields to columns by position. Missing fields are null and extra ones are dropped."""
        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        df = self.without_missing(
            self.reader(spark).csv(list(paths), schema=string_schema)
        )
        return df.select(
            *(F.col(f"`{field.name}`").cast(field.dataType) for field in schema)
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a ``DataFrameReader`` configured for this dialect."""
        reader = spark.read.options(
            **self._dialect(),
            multiLine=self.multi_line,
            nullValue="" if "" in self.missing else _SENTINEL_CHAR,
        )
        return reader.option("lineSep", self.line_end) if self.line_end else reader

    def without_missing(self, df: DataFrame) -> DataFrame:
        """Replace missing-value tokens with null in all string columns."""
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        return df.withColumns(
            {c: null_if_token(F.col(f"`{c}`"), self.missing) for c in string_cols}
        )

    def _dialect(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "encoding": "UTF-8",
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.quote,
            "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


FileFormat = Parquet | DelimitedText

PARQUET = Parquet()
GZIP_CSV = DelimitedText()
