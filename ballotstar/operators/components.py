"""Distributed connected components using randomized contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import math
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotstar.operators.joins import join_on
from ballotstar.sources.scratch import checkpoint, stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def connected_components(edges: DataFrame, batches_per_block: int = 50) -> DataFrame:
    """Return every ``node`` with a ``component`` label identifying its connected component.

    ``edges`` must have two columns of the same type. An edge with a null endpoint adds the other
    endpoint as a node without connecting it to anything.

    Each iteration ranks the nodes by a newly seeded hash, maps each node to the lowest-ranked node
    it is connected to within any one block of edges, and applies that mapping twice. This shrinks
    the graph by at least a constant factor, so the iteration count is logarithmic even for a long
    chain. A block is a fixed number of Arrow batches and edges are never grouped by node, so
    high-degree nodes do not cause straggler tasks. As the graph shrinks, partitions are coalesced
    to keep the blocks full, until the remaining edges fit in one block.
    """
    edges = checkpoint(edges.toDF("node", "other").distinct())
    active_edges = edges.filter(F.col("node") != F.col("other"))
    edges_per_block = batches_per_block * max(
        int(edges.sparkSession.conf.get(_MAX_BATCH_ROWS_CONF)), 1
    )
    mappings = []
    while (num_blocks := math.ceil(active_edges.count() / edges_per_block)) > 1:
        targets = _find_min_rank_targets(
            active_edges.coalesce(num_blocks), len(mappings), batches_per_block
        )
        mapping = checkpoint(_relabel_nodes(targets, "target", targets))
        # A checkpoint would retain the join size estimates, which compound with every iteration.
        active_edges = stage(_contract_edges(active_edges, mapping))
        mappings.append(mapping)
    mappings.append(
        stage(
            _find_min_rank_targets(
                active_edges.coalesce(1), len(mappings), batches_per_block=None
            )
        )
    )

    # Compose the mappings in reverse order, starting from the last and smallest graph.
    nodes = (
        edges.select(F.explode(F.array("node", "other")).alias("node"))
        .dropna()
        .distinct()
    )
    labels = None
    for mapping in [*reversed(mappings), nodes.withColumn("target", F.col("node"))]:
        labels = (
            mapping if labels is None else _relabel_nodes(mapping, "target", labels)
        )
    return labels.select("node", F.col("target").alias("component"))


def _find_min_rank_targets(
    edges: DataFrame, seed: int, batches_per_block: int | None
) -> DataFrame:
    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, batches_per_block)):
            yield _find_min_rank_in_block(pa.concat_batches(block))

    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "other")
    }
    node_type = dict(edges.dtypes)["node"]
    return (
        edges.withColumns(ranks)
        .mapInArrow(label_blocks, f"node {node_type}, rank bigint, target {node_type}")
        .groupBy("node")
        .agg(F.min(F.struct("rank", "target"))["target"].alias("target"))
        # Filter here so both sides of the self-join have the same plan and can reuse one shuffle.
        .filter(F.isnotnull("node"))
    )


def _find_min_rank_in_block(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component within ``edges``."""
    endpoint_ranks = np.concatenate([edges["node_rank"], edges["other_rank"]])
    rank_order = np.argsort(endpoint_ranks)
    # Nodes are dictionary-encoded in rank order, so a lower index means a lower rank.
    nodes = (
        pa.concat_arrays([edges["node"], edges["other"]])
        .take(rank_order)
        .dictionary_encode()
    )
    endpoints = np.empty_like(rank_order)
    endpoints[rank_order] = nodes.indices
    node_ranks = np.empty(len(nodes.dictionary), np.int64)
    parent = np.arange(len(nodes.dictionary))
    node_ranks[endpoints] = endpoint_ranks
    while np.not_equal(*(roots := parent[endpoints].reshape(2, -1))).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return pa.record_batch(
        {
            "node": nodes.dictionary,
            "rank": node_ranks[parent],
            "target": nodes.dictionary.take(parent),
        }
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = _relabel_nodes(_relabel_nodes(edges, "node", mapping), "other", mapping)
    return (
        relabeled.filter(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its mapped target, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("target").alias("_moved")
    )
    joined = join_on(df, targets, [column])
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
