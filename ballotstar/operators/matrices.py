"""Pairwise dot products between sparse vector features, using block matrix multiplication.

A self-join of the long-format table would emit every feature pair for every observation. Instead,
each task multiplies a block of observations at once and emits one partial sum per feature pair
that co-occurs in the block. Spark then aggregates the partial sums.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.arrays import array_sum, evaluate_once
from ballotstar.operators.relational import group_by_hashed_key

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIDES = ("left", "right")


def to_sparse_vectors(
    df: DataFrame,
    group_keys: Sequence[str],
    observation_keys: Sequence[str],
    feature: str,
    **value_columns: str,
) -> DataFrame:
    """Return one row per observation, with a sparse vector for each of ``value_columns``.

    A vector is an array of the non-zero ``(feature, value)`` entries. Rows are range-partitioned,
    so a small group stays in one partition while a large one spans many.
    """
    entries = {
        name: F.when(F.col(column) != 0, sparse_entry(F.col(feature), F.col(column)))
        for name, column in value_columns.items()
    }
    vectors = [F.collect_list(entry).alias(name) for name, entry in entries.items()]
    keys = [*group_keys, *observation_keys]
    return (
        group_by_hashed_key(df.repartitionByRange(*keys), keys)
        .agg(*vectors)
        .drop("_hash")
    )


def sparse_entry(feature: Column, value: Column) -> Column:
    """Build a ``(feature, value)`` struct for a sparse vector."""
    return F.struct(feature.alias("feature"), value.cast("double").alias("value"))


def l1_normalize(vector: str) -> Column:
    """Scale the vector so that its values sum to 1."""

    def divide_by(total: Column) -> Column:
        return F.transform(
            vector, lambda entry: sparse_entry(entry["feature"], entry["value"] / total)
        )

    return evaluate_once(array_sum(F.col(vector)["value"]), divide_by)


def sum_cross_products(
    vectors: DataFrame,
    group_keys: Sequence[str],
    left: str,
    right: str,
    max_block_cells: int = 2_000_000,
) -> DataFrame:
    """Sum the outer products of the ``left`` and ``right`` vectors within each group.

    Returns the ``group_keys`` columns, which must not be null, ``left_feature``, ``right_feature``,
    their summed ``product`` and their ``overlap`` (the number of observations that have both).
    Pairs that never co-occur are omitted. ``max_block_cells`` limits the number of entries in each
    dense matrix built by a task.
    """
    group_keys = list(group_keys)
    vector_pairs = vectors.select(
        *group_keys, F.col(left).alias("left"), F.col(right).alias("right")
    )
    product_schema = (
        "left_feature string, right_feature string, product double, overlap bigint"
    )

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch_by_group(batch, group_keys):
                yield from _compute_block_products(block, group_keys, max_block_cells)

    return (
        vector_pairs.sortWithinPartitions(*group_keys)
        .mapInArrow(
            multiply_batches,
            f"{vector_pairs.select(*group_keys).schema.toNullable().toDDL()}, {product_schema}",
        )
        .groupBy(*group_keys, "left_feature", "right_feature")
        .agg(F.sum("product").alias("product"), F.sum("overlap").alias("overlap"))
    )


def _split_batch_by_group(
    batch: pa.RecordBatch, group_keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    is_group_start = np.zeros(batch.num_rows, dtype=bool)
    is_group_start[:1] = True
    for column in group_keys:
        key_changed = pc.not_equal(batch[column][1:], batch[column][:-1])
        is_group_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
    for start, stop in pairwise([*np.flatnonzero(is_group_start), batch.num_rows]):
        yield batch[start:stop]


def _compute_block_products(
    block: pa.RecordBatch, group_keys: Sequence[str], max_block_cells: int
) -> Iterator[pa.RecordBatch]:
    left, right = (
        block[side].flatten().field("feature").dictionary_encode() for side in _SIDES
    )
    num_rows = block.num_rows
    feature_counts = (len(left.dictionary), len(right.dictionary))
    if num_rows > 1 and num_rows * max(feature_counts) > max_block_cells:
        yield from _compute_block_products(
            block[: num_rows // 2], group_keys, max_block_cells
        )
        yield from _compute_block_products(
            block[num_rows // 2 :], group_keys, max_block_cells
        )
        return
    x = _to_dense_matrix(block["left"], left)
    y = _to_dense_matrix(block["right"], right)
    # Chunk by column to bound the output size. Splitting by row would emit each pair many times.
    chunk_size = max(1, max_block_cells // max(1, feature_counts[1]))
    for start in range(0, feature_counts[0], chunk_size):
        chunk = x[:, start : start + chunk_size]
        overlap = (chunk != 0).astype(np.float32).T @ (y != 0).astype(np.float32)
        i, j = np.nonzero(overlap)
        yield pa.record_batch(
            {
                **{
                    column: pa.repeat(block[column][0], len(i)) for column in group_keys
                },
                "left_feature": left.dictionary.take(start + i),
                "right_feature": right.dictionary.take(j),
                "product": (chunk.T @ y)[i, j],
                "overlap": overlap[i, j].astype(np.int64),
            }
        )


def _to_dense_matrix(vectors: pa.ListArray, features: pa.DictionaryArray) -> np.ndarray:
    matrix = np.zeros((len(vectors), len(features.dictionary)))
    row_indices = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    matrix[row_indices, features.indices.to_numpy()] = (
        vectors.flatten().field("value").to_numpy()
    )
    return matrix
