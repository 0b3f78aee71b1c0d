"""Test substring deduplication against brute-force n-gram counting in Python."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ballotstar.llm.substring_dedup import remove_duplicate_substrings
from ballotstar.llm.suffix_trees import (
    SplitTree,
    find_deepest_internal_nodes,
    find_overfull_cells,
)
from tests.checks import collect_sorted
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = (
            i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        )
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(results)


def assert_matches_reference(
    spark, rows: list[tuple], width: int, **size_options: int
) -> None:
    deduped_rows = remove_duplicate_substrings(
        documents(spark, rows), width, **size_options
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_rows
    )
    assert sort_rows(actual) == reference_substring_dedup(rows, width)


def test_matches_reference_near_length_threshold_and_on_edge_cases(spark):
    rng, texts = random.Random(7), []
    for length in range(30, 45):
        passage = prose(rng, length)
        texts.append(f"{prose(rng, length % 4)} {passage} {prose(rng, length % 3)}")
        texts.append(f"{prose(rng, 50)}\n{passage.replace(' ', chr(9) * 2)}")
    texts += [f"{prose(rng, period)} " * (60 // period) for period in (1, 2, 7, 20, 30)]
    texts += ["x " * 35, "y " * 36, *[prose(rng, 40)] * 300]
    assert_matches_reference(spark, [*enumerate(texts), *make_edge_case_rows()], 35)


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 9000), (5, 7), (13, 2)])
def test_small_cells_extend_prefixes_without_changing_results(
    spark, many_tasks, width, vocabulary
):
    rng = random.Random(width)
    rows = [(n, prose(rng, rng.randrange(60), vocabulary)) for n in range(150)]
    assert_matches_reference(spark, rows, width, cell_suffixes=150)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " x\ta b  c\ny \n"), (2, "a b c"), (3, None)]
    deduped_df = remove_duplicate_substrings(documents(spark, rows), 3)
    assert collect_sorted(deduped_df, "doc_id", "spans", "text") == [
        (1, [(1, 4)], " x\ty \n"),
        (2, [(0, 3)], ""),
        (3, [], None),
    ]


def test_frequent_words_and_ngrams_do_not_skew_groups(spark):
    rng = random.Random(8)
    texts = [prose(rng, 100).replace(" ", " the ") for _ in range(50)] + [
        "same " * 5000
    ]
    batch = pa.record_batch({"passage": range(len(texts)), "text": texts})
    tree = SplitTree(min_words=12, groups=40)
    overfull_cells = find_overfull_cells(
        spark.createDataFrame(pa.table(batch)), tree, cell_suffixes=500
    )
    partitioned, _ = tree.deal([batch], SimpleNamespace(value=overfull_cells))
    group_sizes = [len(records) // 32 for records in partitioned["records"].to_pylist()]
    assert (
        len(overfull_cells) > 0
        and sum(group_sizes) == 50 * (199 - 11) + 1
        and max(group_sizes) <= 500
    )


def test_deepest_internal_nodes_group_identical_paths():
    path_indices, node_ids = find_deepest_internal_nodes(
        np.array([[1, 2], [1, 3], [2, 2], [1, 2], [2, 2], [1, 2]], np.uint32)
    )
    assert [sorted(path_indices[node_ids == n]) for n in (0, 1)] == [[0, 3, 5], [2, 4]]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
