"""Vote aggregation helpers shared by the analytics modules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotstar.functions.conditions import any_of, all_not_null
from ballotstar.functions.election import ballot_party, is_valid_ballot, vote_count
from ballotstar.functions.numbers import sum_where


def sum_positive_votes(
    votes: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Sum positive vote counts by ``keys`` into a ``votes`` column.

    Rows with a null key and groups with no votes are dropped. If ``conditions`` are given, each
    produces a named conditional sum instead, and rows matching none are filtered out up front.
    """
    conditions = conditions or {"votes": F.lit(True)}
    # Clamp the count instead of filtering on it, so each string is parsed once rather than twice.
    return (
        votes.filter(all_not_null(*keys) & any_of(conditions.values()))
        .withColumn("_count", F.greatest(vote_count(), F.lit(0)))
        .groupBy(*keys)
        .agg(
            *(
                sum_where(condition, "_count").alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter(any_of(F.col(name) > 0 for name in conditions))
    )


def valid_votes(
    votes: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Apply ``sum_positive_votes`` to candidate and party votes only. ``party`` may be a key."""
    valid_df = votes.filter(is_valid_ballot()).withColumn("party", ballot_party())
    return sum_positive_votes(valid_df, keys, **conditions)


def group_total(column: str, *partition_cols: str) -> Column:
    """Return the window sum of ``column`` over ``partition_cols``. Partitions must stay small."""
    return F.sum(column).over(Window.partitionBy(*partition_cols))


def group_share(column: str, *partition_cols: str) -> Column:
    """Return ``column`` as a fraction of its ``group_total``, or null if the total is 0."""
    return F.try_divide(column, group_total(column, *partition_cols))
