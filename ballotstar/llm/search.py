"""Exact top-k inner product search, using one ball tree per shard.

Each task searches one shard for one block of queries, so neither side is broadcast. Shards are
searched in waves of increasing size. After each wave, every query's kth best score is passed to the
remaining shards as a threshold. They prune with it from the root down and return only the results
that meet it.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotstar.llm.ball_tree import NO_SCORE, TopKSearch
from ballotstar.llm.batches import expand_group_indices
from ballotstar.llm.execution import compute_num_groups, stage

WAVE_GROWTH_FACTOR = 16

_RESULT_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component ``x`` of ``vector`` to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component. Values that overflow
    are clamped to the 64-bit range.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_size: int = 32_768,
    block_size: int = 8_192,
) -> DataFrame:
    """Return the ``k`` highest inner products for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need a
    ``vec_id`` and an integer ``vector``, as produced by ``quantize``. A query never matches its own
    id, ties are broken by the smaller id, and scores are clamped to the 64-bit range.
    ``shard_size`` and ``block_size`` bound per-task memory and do not affect the result.

    Rows with a null id or vector are dropped. Shorter vectors are zero-padded, so an empty vector
    scores 0. Inputs are not deduplicated: a duplicate candidate can occupy several ranks, and a
    duplicate query produces duplicate results. Other columns are ignored, and an empty input
    returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = _prepare_vectors(vectors, "candidate")
    queries = _prepare_vectors(queries, "query")
    num_shards = compute_num_groups(spark, vectors.count(), shard_size)
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    vectors = vectors.withColumn("shard", _hash_bucket("candidate", num_shards))
    queries = queries.withColumn("block", _hash_bucket("query", num_blocks))
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )

    top_k, first_shard = None, 0
    while first_shard < num_shards:
        last_shard = min(max(1, first_shard * WAVE_GROWTH_FACTOR), num_shards) - 1
        wave_vectors = vectors.filter(F.col("shard").between(first_shard, last_shard))
        wave_results = (
            wave_vectors.withColumn("block", _explode_range(0, num_blocks - 1))
            .groupBy("shard", "block")
            .cogroup(
                _with_score_thresholds(queries, top_k, k)
                .withColumn("shard", _explode_range(first_shard, last_shard))
                .groupBy("shard", "block")
            )
            .applyInArrow(partial(_search_shard, k=k), _RESULT_SCHEMA)
        )
        merged = (
            wave_results
            if top_k is None
            else wave_results.unionByName(top_k.drop("rank"))
        )
        top_k = stage(merged.withColumn("rank", rank).filter(F.col("rank") <= k))
        first_shard = last_shard + 1
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, row_id_col: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.monotonically_increasing_id().alias(row_id_col),
    )
    return stage(typed.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)))


def _hash_bucket(key_col: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(num_buckets)).cast("int")


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    if top_k is None:
        return queries.withColumn("floor", F.lit(None).cast("long"))
    thresholds = top_k.filter(F.col("rank") == k).select(
        "query", F.col("score").alias("floor")
    )
    return queries.join(thresholds, "query", "left")


def _search_shard(vectors: pa.Table, queries: pa.Table, *, k: int) -> pa.Table:
    column_names = [field.split()[0] for field in _RESULT_SCHEMA.split(", ")]
    if len(vectors) == 0 or len(queries) == 0:
        return pa.table([np.empty(0, np.int64)] * len(column_names), column_names)
    matrix = _to_matrix(
        pa.chunked_array(queries["vector"].chunks + vectors["vector"].chunks)
    )
    query_ids = queries["vec_id"].to_numpy()
    thresholds = queries["floor"].fill_null(NO_SCORE).to_numpy()
    search = TopKSearch(matrix[: len(queries)], query_ids, thresholds, k)
    search.run(matrix[len(queries) :], vectors["vec_id"].to_numpy())
    row, col = np.nonzero(search.scores != NO_SCORE)
    matches = search.ids[row, col], search.scores[row, col]
    return pa.table(
        [queries["query"].to_numpy()[row], query_ids[row], *matches], column_names
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[expand_group_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix
