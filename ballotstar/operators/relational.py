"""Generic projections, filters and aggregations driven by a DataFrame's schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_of, all_not_null
from ballotstar.functions.numbers import sum_or_zero, to_long


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``, in order. Case-insensitive, as in Spark."""
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def has_duplicate_names(names: Sequence[str]) -> bool:
    """Return whether ``names`` has duplicates under Spark's case-insensitive resolution."""
    return len({name.lower() for name in names}) < len(names)


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``excluded``, in schema order."""
    return exclude_names(df.columns, excluded)


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has the named column, ignoring case."""
    return not exclude_names([name], df.columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df``, ignoring case."""
    if missing_cols := exclude_names(columns, df.columns):
        raise ValueError(f"unknown columns {missing_cols}; the table has {df.columns}")


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` in the given order, or all columns if none are given."""
    if not columns:
        return df
    require_columns(df, columns)
    return df.select(*columns)


def rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, rejecting the unknown and duplicate names that Spark silently accepts."""
    require_columns(df, column_mapping)
    normalized_mapping = {old.lower(): new for old, new in column_mapping.items()}
    new_names = [
        normalized_mapping.get(column.lower(), column) for column in df.columns
    ]
    if has_duplicate_names(new_names):
        raise ValueError(f"renaming would repeat a column name: {new_names}")
    return df.toDF(*new_names)


def filter_by_values(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep the rows where every column in ``filters`` equals its value. Nulls never match.

    Each value is cast to its column's type, never the reverse. As a result, ``1`` matches the
    code ``"1"`` but not ``"01"``, and the predicate can be pushed down to the scan.
    """
    require_columns(df, filters)
    column_types = {name.lower(): data_type for name, data_type in df.dtypes}
    return df.filter(
        all_of(
            F.col(column)
            == F.lit(value).cast("string").try_cast(column_types[column.lower()])
            for column, value in filters.items()
        )
    )


def drop_null_keys(
    df: DataFrame, key_cols: Iterable[str], nullable: Iterable[str] = ()
) -> DataFrame:
    """Drop rows with a null in any of ``key_cols``, other than those listed in ``nullable``."""
    return df.filter(all_not_null(*exclude_names(key_cols, nullable)))


def cast_to_bigint(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast those ``columns`` that exist and are strings to ``bigint``; ``12.0`` becomes 12.

    A non-integer value raises an error at execution time, so IDs and totals are never silently lost.
    """

    def parse_or_raise(name: str) -> Column:
        raw_value = F.col(name)
        parse_error = F.raise_error(
            F.concat(F.lit(f"{name} is not a whole number: "), raw_value)
        )
        return F.when(
            raw_value.isNotNull(), F.coalesce(to_long(raw_value), parse_error)
        )

    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    cols_to_cast = exclude_names(string_cols, columns_except(df, columns))
    return (
        df.withColumns({name: parse_or_raise(name) for name in cols_to_cast})
        if cols_to_cast
        else df
    )


def sum_by_other_columns(df: DataFrame, measure: str) -> DataFrame:
    """Sum ``measure``, grouping by all other columns. Rows with null keys are grouped too."""
    return df.groupBy(*columns_except(df, [measure])).agg(
        sum_or_zero(measure).alias(measure)
    )


def max_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key with each other column's non-null maximum, computed independently."""
    value_cols = columns_except(df, key_cols)
    if not value_cols:
        return df.distinct()
    max_exprs = [F.max(column).alias(column) for column in value_cols]
    return df.groupBy(*key_cols).agg(*max_exprs).select(*df.columns)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` then the other columns, nulls first."""
    return _select_row_per_key(df, key_cols, order_by, F.min)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = (),
    runs: Sequence[str] = (),
) -> DataFrame:
    """Keep the last row per key, sorted by ``order_by`` then the other columns, nulls first.

    See ``group_by_hashed_key`` for ``runs``.
    """
    return _select_row_per_key(df, key_cols, order_by, F.max, runs)


def group_by_hashed_key(
    df: DataFrame, key_cols: Sequence[str], runs: Sequence[str] = ()
) -> GroupedData:
    """Group by the key, prefixed with its ``_hash``, to speed up sort-based aggregation.

    Spark sorts by key to aggregate strings, structs or arrays. With the hash first, most key
    comparisons take a single integer comparison.

    Args:
        runs: a subset of the key columns to hash instead of the full key. Within a task, groups
            that share these values are output contiguously, which improves compression.
    """
    return df.groupBy(F.hash(*(runs or key_cols)).alias("_hash"), *key_cols)


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func,
    runs: Sequence[str] = (),
) -> DataFrame:
    # An aggregate, unlike a window, reduces a hot key to one row per task before the shuffle.
    sort_cols = [*order_by, *columns_except(df, [*key_cols, *order_by])]
    if not sort_cols:
        return df.distinct()
    deduplicated_df = group_by_hashed_key(df, key_cols, runs).agg(
        agg_func(F.struct(*sort_cols)).alias("_row")
    )
    return deduplicated_df.select(*key_cols, "_row.*").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
