"""Tests for source mixing: hand-computed water-filling targets and sampling accuracy."""

import random
from collections import Counter, defaultdict

import pytest

from ballotstar.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    mix_documents,
    plan_mixture,
    water_fill_targets,
)
from tests.builders import make_df
from tests.checks import collect_sorted
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)


@pytest.mark.parametrize(
    ("sources", "share", "targets"),
    [
        ([(50, 1), (50, 3)], 1, [25, 75]),
        # The second source exceeds its cap only after the first one's excess is redistributed.
        ([(1, 5), (20, 2), (79, 1)], 1, [3, 60, 37]),
        ([(0, 5), (10, 1), (90, 0)], 1, [0, 30, 0]),
        ([(10, 1), (20, 1)], 9, [30, 60]),
    ],
)
def test_redistributes_excess_of_capped_source_by_weight(
    spark, sources, share, targets
):
    result = water_fill_targets(
        make_df(spark, "source_size long, weight double", sources), share, 3
    )
    assert [target for *_, target in collect_sorted(result)] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    rows = [
        (1, "", "en", source) for source in (None, "é", "b", "Z", "src10", "src9", "b")
    ]
    weights = dict(assign_cyclic_weights(documents(spark, rows), (5, 2, 1)).collect())
    assert weights == {"Z": 5, "b": 2, "src10": 1, "src9": 5, "é": 2, None: 1}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    sources = ["hot"] * 900 + ["small"] * 30 + ["rare"] * 5 + ["unwanted"] * 5
    rows = [
        (n, prose(rng, rng.randrange(1, 200)), "en", s) for n, s in enumerate(sources)
    ]
    return [*rows, *make_edge_case_rows(long_words=3000), (8000, "", "en", "wordless")]


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        ("hot", 20),
        ("small", 1),
        ("rare", 5),
        ("wordless", 1),
        (None, 9),
        ("absent", 9),
    ]
    return make_df(spark, "source string, weight int", rows)


@pytest.fixture(scope="module")
def plan(spark, corpus, weights):
    return plan_mixture(documents(spark, corpus), weights)


def test_sampled_size_per_source_is_within_tolerance_of_target(spark, corpus, plan):
    copy_counts = count_copies(documents(spark, corpus), plan).collect()
    sizes = sort_rows((doc_id, len(split_words(text))) for doc_id, text, *_ in corpus)
    assert sort_rows((row.doc_id, row.size) for row in copy_counts) == sizes
    sampled_sizes = Counter()
    copies = defaultdict(set)
    targets = {}
    for row in copy_counts:
        sampled_sizes[row.source] += row.size * row.copies
        copies[row.source].add(row.copies)
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(sum(size for _, size in sizes))
    assert dict(sampled_sizes) == pytest.approx(targets, abs=15)
    assert copies == {
        **{"hot": {0, 1}, "small": {1, 2}, "rare": {3}, None: {3}},
        **{"unwanted": {0}, "wordless": {0}},
    }


def test_plan_depends_on_seed_but_not_partitioning(
    spark, corpus, weights, plan, many_tasks
):
    docs = documents(spark, corpus[::-1], partitions=5)
    assert collect_sorted(plan_mixture(docs, weights)) == collect_sorted(plan)
    assert collect_sorted(
        plan_mixture(docs, weights, seed=1), "cutoff"
    ) != collect_sorted(plan, "cutoff")


def test_mixing_replicates_rows_unchanged(spark, corpus, plan):
    docs = documents(spark, corpus)
    expected = Counter()
    for row in count_copies(docs, plan).collect():
        expected[row.doc_id] += row.copies
    mixed = mix_documents(docs, plan).collect()
    assert Counter(row.doc_id for row in mixed) == +expected
    assert set(mixed) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        mix_documents(
            docs, plan_mixture(docs, assign_cyclic_weights(docs, [1]))
        ).collect()
        == []
    )
