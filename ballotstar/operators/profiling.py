"""Numeric type inference and casting for string columns that contain only numbers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.conditions import any_of
from ballotstar.functions.numbers import sum_where, to_double


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Count null, numeric and non-numeric values in one pass, returning one row per string column.

    ``numeric_type`` is null if any non-null value is not a number. Otherwise it is ``bigint`` if
    all values are integer literals within its range, else ``double``, and ``min_value`` and
    ``max_value`` hold the column's bounds.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    value, number = F.col("value"), F.col("number")
    needs_double = any_of(value.contains(char) for char in ".eE") | (
        F.abs(number) >= 2.0**63
    )
    # Codes have low cardinality, so grouping by value first leaves few to parse. Names have high
    # cardinality, but strings that sort at or after ":" cannot be numeric and are collapsed to ":".
    stats_df = (
        df.unpivot([], string_cols, "column_name", "value")
        .groupBy(
            "column_name", F.when(value >= ":", ":").otherwise(value).alias("value")
        )
        .count()
        .withColumn("number", to_double(value))
        .groupBy("column_name")
        .agg(
            sum_where(value.isNull(), "count").alias("null_values"),
            sum_where(number.isNotNull(), "count").alias("number_values"),
            sum_where(value.isNotNull() & number.isNull(), "count").alias(
                "other_values"
            ),
            F.min(number).alias("least"),
            F.max(number).alias("greatest"),
            F.bool_or(number.isNotNull() & needs_double).alias("needs_double"),
        )
    )
    # Include every string column even when the table is empty.
    column_names_df = df.sparkSession.tvf.explode(F.lit(string_cols)).toDF(
        "column_name"
    )
    count_cols = ["null_values", "number_values", "other_values"]
    is_numeric = F.col("other_values") == 0
    inferred_type = F.when(F.col("needs_double"), "double").otherwise("bigint")
    return (
        column_names_df.join(stats_df, "column_name", "left")
        .fillna(0, count_cols)
        .select(
            "column_name",
            *count_cols,
            F.when(is_numeric, inferred_type).alias("numeric_type"),
            F.when(is_numeric, F.col("least")).alias("min_value"),
            F.when(is_numeric, F.col("greatest")).alias("max_value"),
        )
    )


def infer_numeric_types(profile_df: DataFrame) -> dict[str, str]:
    """Map each numeric column in a ``profile_numeric_columns`` result to its inferred type."""
    numeric_df = profile_df.filter(F.isnotnull("numeric_type"))
    return dict(numeric_df.select("column_name", "numeric_type").collect())


def convert_numeric_columns(
    df: DataFrame, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast string columns whose non-null values are all numeric, leaving the others unchanged.

    Pass the result of ``infer_numeric_types`` as ``column_types`` to skip profiling.
    """
    if column_types is None:
        has_string_cols = any(data_type == "string" for _, data_type in df.dtypes)
        column_types = (
            infer_numeric_types(profile_numeric_columns(df)) if has_string_cols else {}
        )
    return df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in column_types.items()}
    )
