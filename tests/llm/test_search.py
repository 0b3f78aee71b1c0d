"""Test top-k search against brute-force inner products in exact Python integer arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotstar.llm.ball_tree import NO_SCORE, TopKSearch
from ballotstar.llm.search import quantize, search_top_k
from tests.builders import make_df
from tests.checks import collect_sorted

VECTOR_SCHEMA = "vec_id long, vector array<long>, query int, shard int, score int"


def reference_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def drop_nulls(records: list[tuple]) -> list[tuple]:
        return [row for row in records if None not in row and None not in row[1]]

    results = []
    for query_id, query in drop_nulls(queries):
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in drop_nulls(rows)
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [2, 2**29])
def test_three_round_search_handles_ties_edge_cases_and_large_products(spark, largest):
    vectors = (
        np.random.default_rng(16).integers(-largest, largest + 1, (2500, 4)).tolist()
    )
    edge_cases = [
        (-1, None),
        (-2, [1, None]),
        (None, [9, 9]),
        (-3, []),
        (-4, [2] * 6),
        (-4, [2] * 6),
    ]
    rows = [*edge_cases, *enumerate(vectors)]
    input_dfs = make_df(spark, VECTOR_SCHEMA, rows), make_df(
        spark, VECTOR_SCHEMA, rows[:40]
    )
    result_df = search_top_k(*input_dfs, k=7, shard_size=140, block_size=16)
    assert collect_sorted(result_df) == reference_top_k(rows, rows[:40], 7)


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, [1]), (2, [-3]), (3, [0])]])
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    assert collect_sorted(search_top_k(vectors_df, vectors_df)) == reference_top_k(
        rows, rows, 10
    )


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [(1, [2**40]), (2, [-(2**40)]), (3, [3]), (4, [2**41])]
    )
    actual = collect_sorted(
        search_top_k(vectors_df, vectors_df.filter("vec_id = 1")), "vec_id", "score"
    )
    assert actual == [(2, 1 - 2**63), (3, 3 * 2**40), (4, 2**63 - 1)]


def test_ball_tree_prunes_and_shared_lower_bound_improves_pruning():
    rng = np.random.default_rng(17)
    ids = np.arange(8000)
    centroids = rng.integers(-1000, 1000, (16, 8))
    vectors = centroids[ids % 16] + rng.integers(-20, 20, (8000, 8))
    baseline_search = TopKSearch(centroids, np.full(16, -1), np.full(16, NO_SCORE), k=5)
    baseline_search.run(vectors, ids, leaf_size=32)
    assert (baseline_search.scores == -np.sort(-centroids @ vectors.T)[:, :5]).all()
    bounded_search = TopKSearch(
        centroids, np.full(16, -1), 2 * baseline_search.floors, k=5
    )
    bounded_search.run(vectors, ids, leaf_size=32)
    assert bounded_search.products < baseline_search.products < 16 * 8000 / 4


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001, 1e-30], [], None, [None], [math.nan], [-math.inf], [1e30]]
    df = make_df(spark, "n int, v array<float>", list(enumerate(vectors)))
    quantized = collect_sorted(df.select("n", quantize(F.col("v"))))
    assert [vector for _, vector in quantized] == [
        [512, -1, 0],
        [],
        *[None] * 4,
        [2**63 - 1],
    ]
