"""Tests for near-duplicate clustering against an all-pairs pure-Python reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ballotstar.llm.minhash import MinHashIndex
from ballotstar.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.checks import collect_sorted
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and left
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return sort_rows(
        (
            doc_id,
            len(doc_shingles),
            min(clusters[doc_id]),
            min(clusters[doc_id]) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def test_handles_transitive_matches_thresholds_short_texts_and_edge_cases(spark):
    rng = random.Random(9)
    unique_words = [f"w{n}" for n in range(400)]
    texts = [prose(rng, 100)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    # The first pair shares 75 of 100 shingles (at the threshold), the second 74 (just below it).
    texts += [
        " ".join(unique_words[start:end])
        for start, end in ((0, 104), (0, 79), (200, 304), (200, 278))
    ]
    texts += [
        "a b",
        "A\tB",
        "b a",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        "x " * 5,
        "x " * 50,
        "x " * 4,
    ]
    texts += ["x x x", "a b c", "a b b c"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (50, ""),
        (None, "a b"),
        (60, "b a"),
        (60, "a b c d"),
    ]
    assert collect_sorted(
        group_near_duplicates(documents(spark, rows))
    ) == reference_near_dedup(rows)


def test_finds_all_matches_across_blocks_of_large_clusters(spark, many_tasks):
    rng = random.Random(10)
    original = prose(rng, 120)
    boilerplate = prose(rng, 70)
    texts = [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)]
    texts += [original[9:]] * 40
    pages = [f"{boilerplate} {prose(rng, 20)}" for _ in range(60)]
    texts += pages + [apply_random_edits(rng, page, 2) for page in pages[:25]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = group_near_duplicates(documents(spark, rows), block_documents=6)
    assert collect_sorted(result) == reference_near_dedup(rows)


def test_finds_matches_between_distant_blocks_of_same_canopy(spark):
    rng = random.Random(11)
    boilerplate = prose(rng, 3000)
    pages = [f"{boilerplate} {prose(rng, 30)}" for _ in range(15)]
    rows = list(enumerate(pages + [f"{page} more" for page in pages]))
    # With a signature this short, nearly all LSH keys come from the boilerplate all pages share.
    index = MinHashIndex(min_percent=99, chunks=2, chunk_symbols=2)
    result = group_near_duplicates(documents(spark, rows), index, block_documents=6)
    assert collect_sorted(result, "doc_id", "component_id") == [
        (n, n % 15) for n in range(30)
    ]


@pytest.mark.parametrize(
    "index", [MinHashIndex(), MinHashIndex(chunks=9, chunk_errors=2)]
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(12)
    signatures = rng.integers(0, 1 << 16, (300, index.symbols), dtype=np.uint16)
    # Worst case: every chunk but one has one more mismatch than the index tolerates.
    ranks = rng.random((300, index.chunks, index.chunk_symbols)).argsort(axis=2)
    outside_mask = (ranks <= index.chunk_errors).reshape(300, -1)
    within_mask = outside_mask.copy()
    within_mask[
        np.arange(300), (outside_mask * rng.random(outside_mask.shape)).argmax(axis=1)
    ] = False
    assert set(within_mask.sum(axis=1)) == {index.radius}
    assert (
        (index.keys(signatures) == index.keys(signatures ^ within_mask))
        .any(axis=1)
        .all()
    )
    assert not (index.keys(signatures) == index.keys(signatures ^ outside_mask)).any()


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    docs = documents(
        spark, [(3, "a b"), (2, "A B"), (4, None), (5, None), (None, "a b")]
    )
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        docs.filter("doc_id is distinct from 3")
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
