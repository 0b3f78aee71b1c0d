"""Tests for the generic operators against hand-computed and brute-force results."""

import random
import statistics
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballotstar.operators import relational
from ballotstar.operators import matrices
from ballotstar.operators.components import connected_components
from ballotstar.operators.concurrency import map_concurrently
from ballotstar.operators.joins import join_on, split_left_join
from ballotstar.operators.matrices import sum_cross_products, to_sparse_vectors
from ballotstar.operators.ordering import exact_median, add_row_number, rank_in_groups
from ballotstar.operators.profiling import (
    convert_numeric_columns,
    profile_numeric_columns,
)
from ballotstar.operators.similarity import (
    find_similar_entity_pairs,
    find_similar_text_pairs,
)
from tests.builders import make_df
from tests.checks import collect_sorted


def test_filter_by_values_compares_codes_as_strings(spark):
    df = make_df(
        spark, "code string, n bigint", [("1", 1), ("01", 1), ("x", 2), (None, 1)]
    )
    assert collect_sorted(relational.filter_by_values(df, {"CODE": 1, "n": "1"})) == [
        ("1", 1)
    ]
    assert collect_sorted(relational.filter_by_values(df, {"code": None})) == []
    assert relational.filter_by_values(df, {}).count() == 4


@pytest.mark.parametrize(
    "misuse",
    [
        lambda df: relational.select_columns(df, ["c"]),
        lambda df: relational.filter_by_values(df, {"c": 1}),
        lambda df: relational.rename(df, {"c": "d"}),
        lambda df: relational.rename(df, {"a": "b"}),
        lambda df: join_on(df, df, ["a"], "full"),
    ],
)
def test_invalid_arguments_raise_before_any_job_runs(spark, misuse):
    with pytest.raises(ValueError):
        misuse(make_df(spark, "a string, b string", []))


def test_sum_keeps_null_keys_and_returns_zero_for_all_null_values(spark):
    df = make_df(
        spark, "key string, n bigint", [("a", 1), ("a", 2), ("b", None), (None, 4)]
    )
    assert collect_sorted(relational.sum_by_other_columns(df, "n")) == [
        (None, 4),
        ("a", 3),
        ("b", 0),
    ]


def test_max_per_key_is_column_wise_while_first_and_last_keep_whole_rows(spark):
    df = make_df(
        spark,
        "k int, a string, b string",
        [(1, "ZECA", "z"), (1, "ÁLVARO", "a"), (1, None, "m")],
    )
    assert collect_sorted(relational.max_per_key(df, ["k"])) == [(1, "ÁLVARO", "z")]
    assert collect_sorted(relational.last_per_key(df, ["k"])) == [(1, "ÁLVARO", "a")]
    assert collect_sorted(relational.first_per_key(df, ["k"])) == [(1, None, "m")]
    assert collect_sorted(relational.first_per_key(df, ["k"], ["b"])) == [
        (1, "ÁLVARO", "a")
    ]


@pytest.mark.parametrize("join", [join_on, split_left_join])
def test_join_takes_shared_column_from_preferred_side_even_if_null(spark, join):
    left = make_df(
        spark, "k string, shared string", [("a", None), ("b", "L"), (None, "N")]
    )
    right = make_df(
        spark,
        "k string, shared string, pos_y int",
        [("a", "R", 1), ("a", "S", 2), (None, "T", 3)],
    )
    non_null_key_rows = [("a", None, 1), ("a", None, 2), ("b", "L", None)]
    assert collect_sorted(join(left, right, ["k"])) == [
        (None, "N", None),
        *non_null_key_rows,
    ]
    assert collect_sorted(join(left, right, ["k"], nulls_match=True)) == [
        (None, "N", 3),
        *non_null_key_rows,
    ]
    assert collect_sorted(join(left, right, ["k"], prefer="right")) == [
        (None, None, None),
        ("a", "R", 1),
        ("a", "S", 2),
        ("b", None, None),
    ]


def test_null_join_key_does_not_match_empty_string(spark):
    left = make_df(spark, "k string", [(None,)])
    right = make_df(spark, "k string", [("",)])
    assert join_on(left, right, ["k"], "inner", nulls_match=True).isEmpty()


def test_add_row_number_orders_by_code_point_and_overwrites_existing_column(spark):
    df = make_df(
        spark, "key string, id int", [(key, 7) for key in ("9", "10", "Á", "Z", None)]
    )
    numbered_df = add_row_number(df, ["key"], "id", start=2**40)
    assert numbered_df.dtypes == [("id", "bigint"), ("key", "string")]
    assert collect_sorted(numbered_df) == list(
        enumerate([None, "10", "9", "Z", "Á"], 2**40)
    )


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks, size):
    keys = random.Random(size).sample(range(10**6), size)
    numbered_df = add_row_number(
        make_df(spark, "key int", [(key,) for key in keys]), ["key"], "id"
    )
    assert collect_sorted(numbered_df) == list(enumerate(sorted(keys), 1))


def test_rank_and_median_are_correct_for_group_spanning_partitions(spark, many_tasks):
    rng = random.Random(1)
    sizes = {"hot": 1001, "even": 10, "single": 1, None: 4}
    groups = {
        name: [rng.randrange(200) / 8 for _ in range(n)] for name, n in sizes.items()
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(spark, "name string, value double", rows)

    ranked_df = rank_in_groups(df, ["name"], [F.desc("value")])
    assert set(collect_sorted(ranked_df)) == {
        (name, value, position, len(values))
        for name, values in groups.items()
        for position, value in enumerate(sorted(values, reverse=True), 1)
    }
    medians = dict(exact_median(df, ["name"], "value", "median").collect())
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("edges_per_block", [2, 10_000])
def test_connected_components_on_chain_hub_and_random_edges(
    spark, configure, edges_per_block
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_block)})
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(400)] + [(1000, 1001 + i) for i in range(300)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    edges += [(5000, None), (None, 5001), (5002, 5002), (None, None), (1, 0)]

    expected = {
        node: frozenset([node]) for edge in edges for node in edge if node is not None
    }
    for a, b in edges:
        if None not in (a, b):
            expected |= dict.fromkeys(merged := expected[a] | expected[b], merged)

    actual = defaultdict(list)
    edges_df = make_df(spark, "a int, b int", edges)
    for node, component in connected_components(
        edges_df, batches_per_block=1
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("pieces", [2, 3, 4, 8])
def test_finds_all_text_pairs_within_edit_distance_two(spark, pieces):
    rng = random.Random(pieces)
    texts = set()
    for length in range(18):
        text = "".join(rng.choices("abç𝒜", k=length))
        for _ in range(12):
            variant = text
            for _ in range(rng.randint(0, 2)):
                position = rng.randint(0, len(variant))
                suffix = variant[position + rng.randint(0, 1) :]
                variant = variant[:position] + rng.choice(["", "a", "x"]) + suffix
            texts.add(variant)
    distances = {
        frozenset(pair): edit_distance(*pair) for pair in combinations(texts, 2)
    }
    df = make_df(
        spark, "block int, text string", [(1, text) for text in texts] + [(2, "a")]
    )

    actual = find_similar_text_pairs(
        df, ["block"], "text", {1: 5, 10: pieces, 10_000: 6}
    ).collect()
    expected = {pair: distance for pair, distance in distances.items() if distance <= 2}
    assert len(actual) == len(expected)
    assert {frozenset((a, b)): distance for _, a, b, distance in actual} == expected


def test_entity_pairs_use_minimum_edit_distance(spark):
    rows = [
        (1, "ANA", "p"),
        (1, "ANNA", "p"),
        (1, "ANA", "q"),
        (1, "HANNAH", "r"),
        (2, "ANA", "s"),
    ]
    entities_df = make_df(spark, "day int, name string, who string", rows)
    assert collect_sorted(
        find_similar_entity_pairs(entities_df, ["day"], "name", "who")
    ) == [("p", "q", 0), ("p", "r", 2)]


@pytest.mark.parametrize("block_cells", [10, 100_000])
def test_sum_cross_products_matches_brute_force(spark, many_tasks, block_cells):
    rng = random.Random(3)
    cells = [
        (group, observation, feature, rng.randrange(4), rng.randrange(4))
        for group, size in (("large", 120), ("small", 2))
        for observation in range(size)
        for feature in rng.sample("abcdefgh", rng.randint(1, 3))
    ]
    expected = defaultdict(list)
    for *key, feature, x, _ in cells:
        for *other_key, other_feature, _, y in cells:
            if key == other_key and x * y:
                expected[key[0], feature, other_feature].append(x * y)

    df = make_df(spark, "g string, o int, f string, x int, y int", cells)
    vectors_df = to_sparse_vectors(df, ["g"], ["o"], "f", x="x", y="y")
    assert collect_sorted(
        sum_cross_products(vectors_df, ["g"], "x", "y", block_cells)
    ) == sorted(
        (*pair, sum(products), len(products)) for pair, products in expected.items()
    )


def test_pairs_are_emitted_once_per_block_when_matrix_exceeds_cell_limit():
    vectors = pa.array([[{"feature": str(n), "value": 1.0} for n in range(40)]] * 10)
    block = pa.record_batch({"left": vectors, "right": vectors})
    for block_cells in (1600, 1599):
        assert (
            sum(map(len, matrices._compute_block_products(block, [], block_cells)))
            == 40 * 40
        )


def test_column_with_any_non_numeric_value_stays_string(spark):
    df = make_df(
        spark,
        "whole string, real string, huge string, mixed string, typed int",
        [(" 007", "1", "1", "1", 1), (None, "1e3", "9223372036854775808", "x", 2)],
    )
    converted_df = convert_numeric_columns(df)
    assert [dtype for _, dtype in converted_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "int",
    ]
    assert collect_sorted(converted_df) == [
        (None, 1000.0, 2.0**63, "x", 2),
        (7, 1.0, 1.0, "1", 1),
    ]


def test_profiles_columns_of_empty_table(spark):
    profile_df = profile_numeric_columns(make_df(spark, "a string", []))
    assert collect_sorted(profile_df) == [("a", 0, 0, 0, "bigint", None, None)]


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
