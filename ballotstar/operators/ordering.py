"""Scalable row numbers, ranks and medians for large tables and groups.

A window function sorts each group in a single task. These operators range-partition the rows
instead, so a large group spans many tasks. Only the per-partition row counts are combined to
compute each partition's starting offset.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotstar.operators.joins import join_on
from ballotstar.operators.relational import columns_except
from ballotstar.sources.scratch import checkpoint, stage


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a consecutive 64-bit row number, ascending by ``order_by`` with nulls first.

    An existing ``output_col`` is replaced. Ties are numbered in arbitrary order, so ``order_by``
    must define a total ordering for the result to be deterministic.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    partition_starts = F.split(F.lit(",".join(map(str, starts))), ",").cast(
        "array<bigint>"
    )
    row_number = F.get(partition_starts, F.col("_range")) + F.col("_offset")
    return sorted_df.select(
        row_number.alias(output_col), *columns_except(df, [output_col])
    )


def rank_in_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group by ``order_by``, and the ``group_size``.

    Tied rows land in the same partition, so end ``order_by`` with a tiebreaker to avoid skew.
    """
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    # Aggregate per group and partition, so each window below sees only one row per partition.
    partition_stats_df = sorted_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("size"), F.min("_offset").alias("first")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("size").over(group_window.orderBy("_range")) - F.col("size")
    shifts_df = partition_stats_df.select(
        *group_cols,
        "_range",
        (preceding_count - F.col("first") + 1).alias("_shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    # Staging gives Spark size statistics, so it can broadcast small shifts and avoid a shuffle.
    return join_on(
        sorted_df, stage(shifts_df), [*group_cols, "_range"], nulls_match=True
    ).select(
        *df.columns,
        (F.col("_offset") + F.col("_shift")).alias("position"),
        "group_size",
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median non-null value, averaging the middle two for an even count."""
    values_df = df.filter(F.isnotnull(value_col)).select(
        *group_cols, value_col, F.hash("*").alias("_tiebreak")
    )
    ranked_df = rank_in_groups(values_df, group_cols, [value_col, "_tiebreak"])
    midpoint_distance = F.abs(2 * F.col("position") - F.col("group_size") - 1)
    return (
        ranked_df.filter(midpoint_distance <= 1)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add each one's partition ID (``_range``) and index in it (``_offset``).

    Range boundaries are sampled and vary between runs of the same plan. Checkpointing pins them,
    so that counting and numbering see the same partitions even after an executor is lost.
    """
    offset = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_offset": offset}
        )
    )
