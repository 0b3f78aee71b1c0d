"""Equi-joins that resolve duplicate column names and handle skewed join keys."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_of, all_not_null
from ballotstar.operators.relational import columns_except

# Keys with at least this share of the rows are salted, which caps the number of hot keys at 200.
HOT_KEY_SHARE = 0.005
NUM_SALTS = 256


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    *,
    nulls_match: bool = False,
    prefer: Literal["left", "right"] = "left",
) -> DataFrame:
    """Join on ``keys``, returning the left columns and then the right, without duplicate names.

    For a non-key column on both sides, only the ``prefer`` side's copy is kept, even where it is
    null; the other copy is dropped before the join, so it is never read or shuffled.

    Keys are always compared with null-safe equality, and null keys are filtered from the right
    side unless ``nulls_match`` is set. Adaptive query execution (AQE) splits a skewed partition
    only if both sides come directly from a shuffle. With plain equality, a side that was just
    grouped by the keys would reuse that partitioning, leaving a hot key in a single task.
    """
    if how not in ("left", "inner", "semi", "anti") or prefer not in ("left", "right"):
        raise ValueError(f"cannot join with how={how!r} and prefer={prefer!r}")
    if how in ("semi", "anti"):
        right = right.select(*keys)
    shared_columns = columns_except(left, [*keys, *columns_except(left, right.columns)])
    if prefer == "left":
        right = right.drop(*shared_columns)
    else:
        left = left.drop(*shared_columns)
    if not nulls_match:
        right = right.filter(all_not_null(*keys))
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), join_condition, how)
    return joined.drop(*right_keys.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Left-join unaggregated ``df`` to a ``lookup_df`` with one row per key, matching null keys.

    A lookup table within Spark's broadcast threshold is joined directly. Otherwise, hot keys are
    detected and salted: their rows are spread across tasks and the matching lookup row is
    replicated for each salt. AQE measures skew in compressed bytes, so it can miss a hot key whose
    rows compress well.

    Args:
        keys_of: a DataFrame with the same keys as ``df`` that is cheaper to scan for hot keys.
    """
    if _will_be_broadcast(lookup_df):
        return join_on(df, lookup_df, keys, nulls_match=True)
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    hashes = (df if keys_of is None else keys_of).select(key_hash.alias("key"))
    is_hot = key_hash.isin(hashes.freqItems(["key"], HOT_KEY_SHARE).first()[0])
    # Unlike a random salt, the partition id is stable across task retries.
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % NUM_SALTS).otherwise(0)
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0))
    )
    replicated = lookup_df.withColumn("_salt", all_salts)
    return join_on(salted, replicated, [*keys, "_salt"], nulls_match=True).drop("_salt")


def _will_be_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def split_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    prefer: Literal["left", "right"] = "left",
) -> DataFrame:
    """Perform a left ``join_on`` that handles key skew on the right side.

    Spark cannot split skewed partitions on the right side of a left outer join, but it can on both
    sides of an inner join. Matched and unmatched rows are therefore computed separately, at the
    cost of reading the left side twice.
    """
    matched = join_on(
        left, right, keys, "inner", nulls_match=nulls_match, prefer=prefer
    )
    if prefer == "right":
        left = left.drop(*columns_except(right, keys))
    # An anti join would be pushed down into the left plan, preventing reuse of its shuffles.
    right_keys = right.select(*keys).distinct().withColumn("_known", F.lit(True))
    unmatched = join_on(left, right_keys, keys, nulls_match=nulls_match).filter(
        F.isnull("_known")
    )
    return matched.unionByName(unmatched.drop("_known"), allowMissingColumns=True)


def choose_left_join(
    right: DataFrame, keys: Sequence[str], skew_threshold: int = 10_000
) -> Callable[..., DataFrame]:
    """Return ``split_left_join`` if ``right`` is skewed, otherwise ``join_on``.

    ``right`` is skewed if any key has more than ``skew_threshold`` rows. The check scans the key
    columns once.
    """
    hot_keys = right.groupBy(*keys).count().filter(F.col("count") > skew_threshold)
    return join_on if hot_keys.isEmpty() else split_left_join
