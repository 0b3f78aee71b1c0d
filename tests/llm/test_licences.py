"""Tests for licence scanning, using hand-written notices and a brute-force reference."""

import random
import re
import textwrap
from itertools import combinations_with_replacement, pairwise

from ballotstar.llm.licence_notices import COMMON_NOTICES
from ballotstar.llm.licences import scan_licences
from tests.checks import collect_sorted
from tests.llm.corpora import documents, make_edge_case_rows, prose


def reference_licence_matches(
    text: str, notices: dict, min_percent: int
) -> list[tuple]:
    lines = [re.findall("[a-z]+", line) for line in text.split("\n")]
    candidates = []
    nonempty_indices = [index for index, terms in enumerate(lines) if terms]
    for licence, (notice,) in notices.items():
        notice_bigrams = set(pairwise(notice.split()))
        for first, last in combinations_with_replacement(nonempty_indices, 2):
            bigrams = list(pairwise(sum(lines[first : last + 1], [])))
            dice = (
                2
                * len(notice_bigrams.intersection(bigrams))
                / (len(notice_bigrams) + len(set(bigrams)))
            )
            if dice >= min_percent / 100 and min_percent * len(bigrams) <= (
                200 - min_percent
            ) * len(notice_bigrams):
                candidates.append((-dice, first, last, licence))
    candidates.sort()
    return [
        (licence, -neg_dice, first, last)
        for rank, (neg_dice, first, last, licence) in enumerate(candidates)
        if all(
            last < other_first or first > other_last
            for _, other_first, other_last, _ in candidates[:rank]
        )
    ]


def test_size_pruning_does_not_drop_matches(spark):
    rng, terms = random.Random(13), list("abcd")
    notices = {
        f"size {n}": [" ".join(rng.choices(terms, k=n))] for n in (2, 3, 5, 8, 14)
    }
    tokens = [f"{term} " for term in terms] + ["\n", ", "]
    rows = [(n, "".join(rng.choices(tokens, k=rng.randrange(40)))) for n in range(400)]
    expected = [
        (doc_id, reference_licence_matches(text, notices, 70)) for doc_id, text in rows
    ]
    assert sum(bool(matches) for _, matches in expected) > 100
    result = scan_licences(documents(spark, rows), notices, 70)
    assert collect_sorted(result, "doc_id", "matches") == expected


def test_distinguishes_similar_notices_wrapped_in_comments(spark):
    rng = random.Random(14)
    licence_notices = [
        (licence, notice)
        for licence, notices in COMMON_NOTICES.items()
        for notice in notices
    ]
    rows = [
        (
            n,
            "\n * ".join(
                [prose(rng, 30), *textwrap.wrap(notice.upper(), 30), prose(rng, 30)]
            ),
        )
        for n, (_, notice) in enumerate(licence_notices)
    ]
    actual = collect_sorted(
        scan_licences(documents(spark, rows)), "doc_id", "licence", "dice"
    )
    assert actual == [
        (n, licence, 1.0) for n, (licence, _) in enumerate(licence_notices)
    ]


def test_handles_wording_variants_trailing_notices_and_edge_cases(spark):
    rng = random.Random(15)
    long_text = "\n".join(prose(rng, 10) for _ in range(3000))
    rows = [
        (1, "This is released under the MIT licence"),
        (2, f"All rights reserved.\n{long_text}\nLicensed under CC BY 4.0"),
        (3, f"{prose(rng, 20)} all rights reserved {prose(rng, 20)}"),
        *make_edge_case_rows(),
    ]
    actual = collect_sorted(scan_licences(documents(spark, rows)), "doc_id", "matches")
    assert len(actual) == len(rows)
    assert {doc_id: matches for doc_id, matches in actual if matches} == {
        1: [("MIT", 0.8, 0, 0)],
        2: [
            ("LicenseRef-All-Rights-Reserved", 1.0, 0, 0),
            ("CC-BY-4.0", 1.0, 3001, 3001),
        ],
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []
