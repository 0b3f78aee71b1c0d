"""High-cardinality aggregations with a task size that does not grow with the table.

Spark runs a partial aggregation in the scan tasks and then shuffles by all grouping keys. When
most keys are unique, each task holds its entire input in memory, and the shuffle scatters rows
that would compress well together. These helpers repartition by a coarser key first.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About 200 MB of vote rows in memory. Adaptive query execution sizes partitions by compressed
# bytes, which would make tasks many times larger.
ROWS_PER_TASK = 400_000
_SPLITS_PER_TASK = 2
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class Portions:
    """A partitioning plan that co-locates rows with the same values in the ``together`` columns.

    Attributes:
        crowded: the skewed hash buckets, which contain a key with too many rows for one task.
    """

    together: Sequence[str]
    tasks: int
    crowded: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, partition_cols: Sequence[str]) -> "Portions":
        """Compute a partitioning plan for ``df``. Triggers one scan of the key columns."""
        bucket_sizes = dict(df.groupBy(_hash_bucket(partition_cols)).count().collect())
        total_rows = sum(bucket_sizes.values())
        skew_threshold = max(ROWS_PER_TASK, 2 * total_rows / _NUM_BUCKETS)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(parallelism, math.ceil(total_rows / ROWS_PER_TASK))
        return cls(
            partition_cols,
            num_tasks,
            [bucket for bucket, size in bucket_sizes.items() if size > skew_threshold],
        )

    def reduce(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition ``df`` and apply ``aggregate``, whose keys must include all of ``together``.

        Skewed buckets are not repartitioned, so Spark's partial aggregation can combine their
        duplicate keys before shuffling by the full grouping key.
        """
        if not self.crowded:
            return aggregate(df.repartition(self.tasks, *self.together))
        is_skewed = _hash_bucket(self.together).isin(*self.crowded)
        repartitioned_df = df.filter(~is_skewed).repartition(self.tasks, *self.together)
        return aggregate(repartitioned_df).unionByName(aggregate(df.filter(is_skewed)))


def group_split_id(
    df: DataFrame, group_key: Column, colocate_cols: Sequence[str]
) -> Column:
    """Return a salted key that divides each group into splits small enough to fit several per task.

    Rows of a group with equal ``colocate_cols`` stay in the same split. The largest group
    determines the number of splits, so small groups are only split when a larger one is.
    """
    max_group_size = (
        df.groupBy(group_key.alias("group")).count().agg(F.max("count")).first()[0] or 1
    )
    num_splits = math.ceil(max_group_size * _SPLITS_PER_TASK / ROWS_PER_TASK)
    return F.xxhash64(group_key, F.pmod(F.hash(*colocate_cols), F.lit(num_splits)))


def _hash_bucket(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_BUCKETS))
