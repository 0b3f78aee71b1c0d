"""Output databases for published tables: a Spark catalog database or an external JDBC database."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the session's catalog."""

    spark: SparkSession
    name: str

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "CatalogDatabase":
        """Get or create the database ``name``. ``location`` defaults to the warehouse directory."""
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        if location is None:
            spark.sql(statement, {"name": name})
        else:
            spark.sql(
                f"{statement} LOCATION :location", {"name": name, "location": location}
            )
        return cls(spark, name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "CatalogDatabase":
        """Create an empty database in the scratch directory, for jobs with no target database."""
        return cls.create(
            spark, f"ballotstar_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
        )

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Overwrite all rows of ``table`` with ``df``.

        An existing table keeps its definition, and columns missing from ``df`` are set to null.
        """
        full_name = f"{self.name}.{table}"
        if not self.spark.catalog.tableExists(full_name):
            df.write.saveAsTable(full_name)
            return
        target_cols = [column.lower() for column in self.spark.table(full_name).columns]
        source_cols = {column.lower() for column in df.columns}
        if extra_cols := sorted(source_cols.difference(target_cols)):
            raise ValueError(f"{full_name} has no columns {extra_cols}")
        aligned_cols = [
            column if column in source_cols else F.lit(None).alias(column)
            for column in target_cols
        ]
        if (
            self.spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower()
            == "dynamic"
        ):
            # Dynamic partition overwrite would leave stale data in partitions that get no new rows.
            self.spark.sql("TRUNCATE TABLE IDENTIFIER(:name)", {"name": full_name})
        df.select(*aligned_cols).write.insertInto(full_name, overwrite=True)

    def read(self, table: str) -> DataFrame:
        """Read ``table`` from the catalog."""
        return self.spark.table(f"{self.name}.{table}")


@dataclass(frozen=True)
class JdbcDatabase:
    """An external database that executors write to over at most ``connections`` connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Truncate ``table``, preserving its keys and indexes, and insert ``df``."""
        writer = df.write.options(
            truncate=True, numPartitions=self.connections, batchsize=10_000
        )
        writer.jdbc(self.url, table, "overwrite", dict(self.properties))

    def read(
        self, table: str, split_by: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Read all rows of ``table``.

        Args:
            split_by: a numeric partition column and its approximate lower and upper bounds, used
                to parallelize the read across ``connections``. If omitted, one task reads all rows.
        """
        partition_args = (*split_by, self.connections) if split_by else ()
        return self.spark.read.jdbc(
            self.url, table, *partition_args, properties=dict(self.properties)
        )


Database = CatalogDatabase | JdbcDatabase
