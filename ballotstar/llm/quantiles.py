"""Mergeable quantile sketches stored as DataFrames of logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Sketches are merged by summing bucket counts, so
the result is independent of partitioning and merge order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ratio between adjacent bucket boundaries. Out-of-range values are clamped to the first or last
# bucket, so a sketch has at most 1,400 rows regardless of input size.
BUCKET_GROWTH_FACTOR = 1.02
SMALLEST, LARGEST = 1e-6, 1e6


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch the non-null values of ``value_col`` per group: the keys, ``bucket`` and ``count``."""
    clamped = F.least(F.greatest(value_col, F.lit(SMALLEST)), F.lit(LARGEST))
    bucket = F.ceil(F.log(clamped) / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(F.isnotnull(value_col)).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``sketches`` with the same ``keys``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and the named quantiles, within 1% relative error."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *(
                F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )
