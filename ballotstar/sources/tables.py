"""The five input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ballotstar import model
from ballotstar.sources.files import HadoopDirectory
from ballotstar.sources.formats import PARQUET
from ballotstar.sources.headed_files import DelimitedFileReader
from ballotstar.sources.store import Store


def string_fields(*columns: str) -> list[StructField]:
    """Return a nullable string field for each of ``columns``."""
    return [StructField(column, StringType()) for column in columns]


@dataclass(frozen=True)
class SourceTable:
    """An input table with a declared schema.

    Declaring the schema avoids a schema inference job, keeps partition columns such as the year as
    strings, and lets sources with and without the timestamp columns be read the same way.
    """

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``, conformed to the declared schema.

        Looks for a file or directory named ``<name>.parquet``, then ``<name>.csv`` or
        ``<name>.csv.gz``, and finally for a table in a ``Store`` at ``data_dir``.
        """
        directory = HadoopDirectory(spark, data_dir)
        if directory.has(f"{self.name}.parquet"):
            path = f"{directory.path}/{self.name}.parquet"
            return self._as_declared(PARQUET.read(spark, [path], self.schema))
        for file_name in (f"{self.name}.csv", f"{self.name}.csv.gz"):
            if directory.has(file_name):
                return self._as_declared(
                    DelimitedFileReader(spark, [f"{directory.path}/{file_name}"]).read()
                )
        snapshot = Store(spark, data_dir).current()
        if self.name not in snapshot:
            raise FileNotFoundError(f"{directory.path} holds no table {self.name!r}")
        return self._as_declared(snapshot.read(self.name))

    def _as_declared(self, df: DataFrame) -> DataFrame:
        if df.schema == self.schema:
            return df
        missing_cols = set(self.schema.names).difference(
            column.lower() for column in df.columns
        )
        if missing_required_cols := sorted(
            missing_cols.difference(model.TIMESTAMP_COLUMNS)
        ):
            raise ValueError(f"{self.name} lacks the columns {missing_required_cols}")
        df = df.select("*", *(F.lit(None).alias(name) for name in missing_cols))
        return df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema)
        )

    def stream(
        self, spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files arriving in ``landing_dir`` as a stream."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing_dir)


VOTES = SourceTable(
    "votes", StructType(string_fields(*model.VOTE_COLUMNS, *model.TIMESTAMP_COLUMNS))
)
CANDIDATES = SourceTable(
    "candidates",
    StructType(string_fields(*model.CANDIDATE_COLUMNS, *model.TIMESTAMP_COLUMNS)),
)
COALITIONS = SourceTable(
    "coalitions",
    StructType(string_fields(*model.COALITION_COLUMNS, *model.TIMESTAMP_COLUMNS)),
)
EXTRACTS = SourceTable(
    "csv_extracts",
    StructType(
        [
            StructField("extract_id", LongType()),
            *string_fields("source_name", "ano", "cargo", "area"),
            StructField("fetched_at", TimestampType()),
            *string_fields("body"),
        ]
    ),
)
STORED_PEOPLE = SourceTable(
    "stored_people",
    StructType(
        [
            StructField("id", LongType()),
            *string_fields(model.FULL_NAME, model.BALLOT_NAME, model.VOTER_ID),
        ]
    ),
)
