"""Tests for line deduplication against a sequential pure-Python reference."""

import random

import pytest

from ballotstar.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.checks import collect_sorted
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, split_words


def reference_line_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window + 1):
            window_text = "\n".join(lines[start : start + window])
            if window_text in seen and split_words(window_text):
                removed.update(range(start, start + window))
            seen.add(window_text)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, len(lines), len(removed), deduped_text)
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize("window", [1, 3])
def test_keeps_only_first_occurrence_of_duplicate_windows(spark, many_tasks, window):
    rng = random.Random(window)
    lines = ["a", "b", "ab", "", " ", "a\r", "é", "c d", "C D"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(300)]
    rows += [
        (400, "\n".join(str(n % 7000) for n in range(20_000))),
        (None, rows[0][1]),
        rows[5],
    ]
    rows += make_edge_case_rows()
    assert collect_sorted(
        deduplicate_lines(documents(spark, rows), window)
    ) == reference_line_dedup(rows, window)


def test_drops_only_emptied_documents_and_preserves_other_columns(spark):
    docs = documents(
        spark,
        [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "x\na\nb\nc\ny"), (4, None), (5, "")],
    )
    cleaned = drop_repeated_lines(docs)
    assert collect_sorted(cleaned, "doc_id", "text") == [
        (1, "a\nb\nc"),
        (3, "x\ny"),
        (4, None),
        (5, ""),
    ]
    assert collect_sorted(cleaned.drop("text")) == collect_sorted(
        docs.filter("doc_id != 2").drop("text")
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
