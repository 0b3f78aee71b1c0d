"""Test quality metrics against a Python reference, and adaptive thresholds on mixed corpora."""

import random
from collections import Counter

import numpy as np
import pytest

from ballotstar.llm import quantiles
from ballotstar.llm.quality_rules import (
    compute_adaptive_thresholds,
    evaluate_quality,
    filter_by_quality,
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

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "#|", "é𝒜 ", "\r", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(400)
    ]
    half_repeated = " ".join(f"w{n}" for n in [*range(75), *range(25)])
    rows += [
        (500, half_repeated),
        (501, f"{half_repeated} w25"),
        (502, prose(rng, 50)),
        (503, prose(rng, 49)),
    ]
    rows += make_edge_case_rows()
    actual = collect_sorted(
        evaluate_quality(documents(spark, rows)), *BASE_COLUMNS, "base_failed", "kept"
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert not any(failed and kept for *_, failed, kept in actual)
    assert {row[0] for row in actual if row[-1]} >= {None, -1, 502, 9004}


@pytest.fixture(scope="module")
def mixed_corpus(spark):
    """Return a corpus of prose, a symbol-heavy source, and a few equally symbol-heavy outliers."""
    rng = random.Random(4)

    def make_text(has_symbols: bool) -> str:
        return prose(rng, 80).replace(" ", "# " if has_symbols else " ")

    inliers = [("en", "news", False)] * 200 + [("en", "code", True)] * 60
    inliers += [(None, None, False)] * 60
    outliers = [
        ("en", "news", True),
        ("en", "tiny", True),
        (None, None, True),
        ("xx", "tiny", True),
    ]
    rows = [
        (n, make_text(has_symbols), *group)
        for n, (*group, has_symbols) in enumerate(outliers + inliers)
    ]
    return documents(spark, [*rows, (999, make_text(False), "xx", "tiny")])


def test_outliers_are_detected_per_source(mixed_corpus, many_tasks):
    rejected_df = evaluate_quality(mixed_corpus).filter("not kept")
    assert collect_sorted(rejected_df, "doc_id", "outliers") == [
        (n, ["symbols"]) for n in range(4)
    ]


def test_filter_returns_passing_rows_unchanged(mixed_corpus):
    filtered_df = filter_by_quality(mixed_corpus)
    assert filtered_df.columns == mixed_corpus.columns
    assert collect_sorted(filtered_df) == collect_sorted(
        mixed_corpus.filter("doc_id >= 4")
    )


def test_small_group_falls_back_to_language_thresholds(mixed_corpus):
    thresholds_df = compute_adaptive_thresholds(mixed_corpus).filter(
        "signal = 'symbols' and lang = 'en'"
    )
    assert collect_sorted(thresholds_df, "source", "high") == [
        ("code", pytest.approx(79 / 80 + 0.15, rel=0.01)),
        ("news", pytest.approx(0.15, abs=1e-5)),
        ("tiny", pytest.approx(0.15, abs=1e-5)),
    ]


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    values = np.random.default_rng(5).lognormal(0, 2, 4000)
    df = make_df(
        spark, "part int, x double", [(n % 7, x) for n, x in enumerate([*values, None])]
    )
    merged_df = quantiles.merge(quantiles.sketch(df, ["part"], "x"), [])
    assert collect_sorted(merged_df) == collect_sorted(quantiles.sketch(df, [], "x"))
    actual = quantiles.estimate_quantiles(
        merged_df, [], {"low": 0.1, "high": 0.99}
    ).first()
    expected = np.quantile(values, [0.1, 0.99], method="inverted_cdf")
    assert list(actual) == pytest.approx([4000, *expected], rel=0.01)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_valid_documents_keeps_no_rows(spark, rows):
    assert collect_sorted(evaluate_quality(documents(spark, rows)), "kept") == [
        (False,)
    ] * len(rows)
