"""A file-based table store with atomic multi-table commits.

Overwriting a path in place deletes the old table before the new one exists, and cannot be done
from a plan that reads that path. Instead, every write goes to a new directory, and a small JSON
commit file records which directories make up each table. Partial output from a failed job is never
committed, so it is never read. This module never deletes data and assumes a single writer.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ballotstar.functions.text import matches
from ballotstar.sources.files import HadoopDirectory
from ballotstar.sources.formats import PARQUET, FileFormat
from ballotstar.sources.scratch import new_scratch_path

_COMMITS_DIR = "_commits"
_WRITE_DIR_PREFIX = "write="
FALLBACK_PARTITION = "other"


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme, which produces paths such as ``year=2014/office=6``.

    Each partition column is a copy of its source column, and any value that is not a 1-4 digit code
    goes to the fallback partition ``other``. An unexpected value therefore cannot produce an
    invalid path or be altered by path encoding.

    Attributes:
        levels: maps each partition column to its source column, outermost first.
        bucket_by: the columns hashed to split each partition into ``buckets`` subdirectories, so
            that updating a few keys rewrites only a few buckets.
    """

    levels: Mapping[str, str] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    buckets: int = 1

    def labels(self) -> dict[str, Column]:
        """Return the expression for each partition column, keyed by name."""
        partition_cols = {
            level: F.when(matches(column, "[0-9]{1,4}"), F.col(column)).otherwise(
                FALLBACK_PARTITION
            )
            for level, column in self.levels.items()
        }
        if self.bucket_by:
            bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets))
            partition_cols["bucket"] = bucket.cast("string")
        return partition_cols

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions get one file and large ones span several tasks."""
        partition_cols = self.labels()
        return (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .drop(*partition_cols)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition paths of the rows in ``df``."""
        return {row[0] for row in df.select(self.partition()).distinct().collect()}

    def partition(self) -> Column:
        """Return an expression for a row's partition path."""
        segments = [
            F.concat(F.lit(f"/{level}="), value)
            for level, value in self.labels().items()
        ]
        return F.concat_ws("", *segments)


UNPARTITIONED = PartitionLayout()


class Snapshot:
    """The tables of a store as of a single commit.

    Attributes:
        notes: small JSON metadata values committed with the tables, such as a job's progress.
    """

    def __init__(self, store: "Store", number: int, tables: dict, notes: dict):
        self.store = store
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of ``table``, optionally limited to ``partitions``."""
        if table not in self:
            raise KeyError(f"no table {table!r} is stored in {self.store.folder.path}")
        return [
            f"{self.store.folder.path}/{table}/{write_dir}{partition}"
            for write_dir, active_partitions in self.tables[table]["writes"].items()
            for partition in active_partitions
            if partitions is None or partition in partitions
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read ``table`` as of this snapshot. Later commits do not affect the returned DataFrame.

        For Parquet data outside the fallback partitions, the source columns of the partitioning are
        read from the directory names, so filters on them benefit from partition pruning.
        """
        spark = self.store.spark
        paths = self.paths(table, partitions)
        schema = StructType.fromJson(self.tables[table]["schema"])
        levels = self.tables[table].get("levels")
        base_path = f"{self.store.folder.path}/{table}"
        fallback_paths = [
            path
            for path in paths
            if f"={FALLBACK_PARTITION}" in path.removeprefix(base_path)
        ]
        if (
            not levels
            or len(fallback_paths) == len(paths)
            or self.store.file_format != PARQUET
        ):
            return self.store.file_format.read(spark, paths, schema)
        partitioned_schema = StructType(
            [*schema, *(StructField(level, StringType()) for level in levels)]
        )
        level_by_column = {column.lower(): level for level, column in levels.items()}
        partitioned_df = (
            spark.read.schema(partitioned_schema)
            .option("basePath", base_path)
            .parquet(*sorted(set(paths).difference(fallback_paths)))
            .select(
                *(
                    F.col(level_by_column.get(name.lower(), name)).alias(name)
                    for name in schema.names
                )
            )
        )
        return (
            partitioned_df.union(PARQUET.read(spark, fallback_paths, schema))
            if fallback_paths
            else partitioned_df
        )

    def layout_of(self, table: str, layout: PartitionLayout) -> PartitionLayout:
        """Return ``layout``, using the stored bucket count if ``table`` already exists."""
        return (
            replace(layout, buckets=self.tables[table]["buckets"])
            if table in self
            else layout
        )

    def writes_per_partition(self, table: str) -> Counter[str]:
        """Count the writes that currently make up each partition of ``table``."""
        partition_lists = self.tables[table]["writes"].values() if table in self else ()
        return Counter(
            partition for partitions in partition_lists for partition in partitions
        )


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which other readers see only after commit."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: PartitionLayout = UNPARTITIONED,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite ``table``, or only the given ``partitions``, with ``df``."""
        retained_writes = {}
        if partitions is not None and table in self:
            for write_dir, active_partitions in self.tables[table]["writes"].items():
                retained_writes[write_dir] = [
                    partition
                    for partition in active_partitions
                    if partition not in partitions
                ]
        self._write(table, df, layout, retained_writes)

    def append(
        self, table: str, df: DataFrame, layout: PartitionLayout = UNPARTITIONED
    ) -> None:
        """Append ``df`` to ``table``, creating the table if it does not exist."""
        self.replace(table, df, layout, partitions=())

    def drop(self, table: str) -> None:
        """Drop ``table`` from this commit if it exists, without deleting its data files."""
        self.tables.pop(table, None)

    def _write(
        self, table: str, df: DataFrame, layout: PartitionLayout, retained_writes: dict
    ) -> None:
        if any(retained_writes.values()):
            stored_schema = StructType.fromJson(
                self.tables[table]["schema"]
            ).simpleString()
            if stored_schema != df.schema.simpleString():
                raise ValueError(
                    f"{table} holds {stored_schema}, not {df.schema.simpleString()}"
                )
        store_dir = self.store.folder
        write_dir = f"{_WRITE_DIR_PREFIX}{self.number:08d}-{uuid.uuid4().hex[:12]}"
        partition_cols = layout.labels()
        self.store.file_format.write(
            df.withColumns(partition_cols),
            f"{store_dir.path}/{table}/{write_dir}",
            list(partition_cols),
        )
        new_partitions = [""]
        for level in partition_cols:
            new_partitions = [
                f"{parent}/{name}"
                for parent in new_partitions
                for name in store_dir.names(f"{table}/{write_dir}{parent}")
                if name.startswith(f"{level}=")
            ]
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "levels": dict(layout.levels),
            "buckets": layout.buckets,
            "writes": {
                name: partitions
                for name, partitions in {
                    **retained_writes,
                    write_dir: new_partitions,
                }.items()
                if partitions
            },
        }


class Store:
    """A set of named tables under ``path``, which defaults to a new scratch directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path or new_scratch_path(spark, "store"))
        self.file_format = file_format
        commit_files = [
            name for name in self.folder.names(_COMMITS_DIR) if name.endswith(".json")
        ]
        self._last_seen = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if nothing has been committed."""
        number = self._last_seen
        while self.folder.has(_commit_path(number + 1)):
            number += 1
        self._last_seen = number
        if number == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(self, **json.loads(self.folder.read_text(_commit_path(number))))

    def read(self, table: str) -> DataFrame:
        """Read ``table`` as of the latest commit."""
        return self.current().read(table)

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Open a transaction and commit its writes atomically if the block exits without error."""
        snapshot = self.current()
        draft = Draft(self, snapshot.number + 1, snapshot.tables, snapshot.notes)
        yield draft
        manifest = {
            "number": draft.number,
            "tables": draft.tables,
            "notes": draft.notes,
        }
        self.folder.create_text(_commit_path(draft.number), json.dumps(manifest))

    def replace(
        self, table: str, df: DataFrame, layout: PartitionLayout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite ``table`` in its own commit and return the stored result."""
        with self.commit() as draft:
            draft.replace(table, df, layout)
        return draft.read(table)

    def append(
        self, table: str, df: DataFrame, layout: PartitionLayout = UNPARTITIONED
    ) -> None:
        """Append ``df`` to ``table`` in its own commit."""
        with self.commit() as draft:
            draft.append(table, df, layout)

    def superseded(self) -> list[str]:
        """List directories from earlier or failed writes that the latest commit does not reference.

        They can be deleted once no running job is reading an earlier snapshot.
        """
        snapshot = self.current()
        return [
            f"{self.folder.path}/{table}/{write_dir}"
            for table, metadata in snapshot.tables.items()
            for write_dir in self.folder.names(table)
            if write_dir not in metadata["writes"]
            and write_dir < f"{_WRITE_DIR_PREFIX}{snapshot.number + 1:08d}"
        ]


def _commit_path(number: int) -> str:
    return f"{_COMMITS_DIR}/{number:08d}.json"
