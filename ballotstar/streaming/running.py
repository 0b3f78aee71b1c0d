"""Keyed streaming tables whose update cost scales with the batch size, not the table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotstar.operators.relational import last_per_key, columns_except
from ballotstar.sources.store import UNPARTITIONED, Draft, PartitionLayout, Snapshot

_COMMIT_NUMBER_COLUMN = "commit_number"


@dataclass(frozen=True)
class RunningTable:
    """A merge-on-read table: changes are appended, then merged to one row per key at read time.

    Attributes:
        fold: merges the rows of each key into one. Must be associative, so that merging in
            stages gives the same result.
        max_writes: number of appends to a partition after which it is compacted.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame]
    layout: PartitionLayout = UNPARTITIONED
    max_writes: int = 32

    @classmethod
    def of_sums(
        cls, name: str, key: Sequence[str], layout: PartitionLayout = UNPARTITIONED
    ) -> "RunningTable":
        """Create a table that treats changes as increments and sums all non-key columns."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            sum_exprs = [
                F.sum(column).alias(column)
                for column in columns_except(df, [*key, _COMMIT_NUMBER_COLUMN])
            ]
            return df.groupBy(*key).agg(
                *sum_exprs, F.max(_COMMIT_NUMBER_COLUMN).alias(_COMMIT_NUMBER_COLUMN)
            )

        return cls(name, sum_by_key, layout)

    @classmethod
    def of_latest(cls, name: str, key: Sequence[str]) -> "RunningTable":
        """Create a table that treats changes as upserts and keeps the latest row per key."""
        return cls(name, lambda df: last_per_key(df, key, [_COMMIT_NUMBER_COLUMN]))

    def add(self, draft: Draft, changes: DataFrame) -> None:
        """Append one batch's ``changes``, first compacting partitions that reached ``max_writes``."""
        write_counts = draft.writes_per_partition(self.name)
        if partitions_to_compact := {
            partition
            for partition in write_counts
            if write_counts[partition] >= self.max_writes
        }:
            existing_df = draft.read(self.name, partitions_to_compact)
            compacted_df = self.fold(existing_df).select(*existing_df.columns)
            draft.replace(self.name, compacted_df, self.layout, partitions_to_compact)
        versioned_df = changes.withColumn(
            _COMMIT_NUMBER_COLUMN, F.lit(draft.number).cast("bigint")
        )
        draft.append(self.name, versioned_df, self.layout)

    def changes(
        self, snapshot: Snapshot, partitions: set[str] | None = None
    ) -> DataFrame:
        """Return the stored rows unmerged, for callers that do not need one row per key."""
        return snapshot.read(self.name, partitions).drop(_COMMIT_NUMBER_COLUMN)

    def read(self, snapshot: Snapshot, partitions: set[str] | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to ``partitions``."""
        return self.fold(snapshot.read(self.name, partitions)).drop(
            _COMMIT_NUMBER_COLUMN
        )
