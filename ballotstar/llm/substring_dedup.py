"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

Most suffixes are unique, and a cheap prefilter rules them out without missing any duplicates.
Identical windows have the same minimizer (the minimum hash of their n-grams), and there is only
about one minimizer per 13 words. Only suffixes whose minimizer occurs more than once are inserted
into the suffix trees, which find the duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotstar.llm.batches import (
    Words,
    split_batches_by_size,
    find_run_starts,
    to_utf8_bytes,
    extend_ngram_hashes,
)
from ballotstar.llm.columns import row_key
from ballotstar.llm.execution import Batches, hint_shuffle_hash, map_batches, stage
from ballotstar.llm.suffix_trees import find_repeated_spans
from ballotstar.operators.joins import join_on


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 35, cell_suffixes: int = 500_000
) -> DataFrame:
    """Remove all occurrences of every sequence of ``min_words`` words that occurs more than once.

    Words are compared exactly, ignoring the whitespace between them, and duplicates within a single
    document count too. ``cell_suffixes`` sizes the subtrees to fit in executor memory and does not
    affect the result.

    Returns:
        Each row's ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets
        (``start``, exclusive ``end``), and the remaining ``text`` with its original whitespace.

    A null text has no words and stays null, and a text shorter than ``min_words`` is unchanged.
    Long texts are never truncated. Every row is treated as a document, even if its id is null or
    duplicated, so a duplicate row counts as duplicate text. Other columns are ignored, and an empty
    input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a repeat must hold at least one word")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key(),
        F.col("text").alias("text"),
    )
    passages = _find_candidate_passages(keyed_docs, min_words)
    repeats = find_repeated_spans(passages, min_words, cell_suffixes).join(
        passages, "passage"
    )
    span = F.struct(
        *(
            (F.col("first_word") + F.col(bound)).alias(bound)
            for bound in ("start", "end")
        )
    )
    spans = stage(
        repeats.groupBy("doc_id", "row_key").agg(F.collect_set(span).alias("spans"))
    )
    return map_batches(
        join_on(
            keyed_docs,
            hint_shuffle_hash(spans),
            ["doc_id", "row_key"],
            nulls_match=True,
        ),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, text string",
    )


def _find_candidate_passages(keyed_docs: DataFrame, min_words: int) -> DataFrame:
    """Return the passages in which every window's minimizer also occurs at another position."""
    minimizers = stage(
        map_batches(
            keyed_docs.select("row_key", "text"),
            partial(_compute_minimizers, width=min_words),
            "minimizer long, places long, row_key long, start int, end int",
        )
    )
    repeated = (
        minimizers.groupBy("minimizer").sum("places").filter(F.col("sum(places)") > 1)
    )
    # A row key collision is harmless: each document just gets the other's candidate spans too.
    candidate_spans = stage(
        join_on(minimizers, repeated, ["minimizer"], "semi")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    passages = map_batches(
        join_on(keyed_docs, hint_shuffle_hash(candidate_spans), ["row_key"], "inner"),
        partial(_extract_passages, width=min_words),
        "doc_id long, row_key long, first_word long, suffixes long, text binary",
    )
    return stage(passages.withColumn("passage", F.monotonically_increasing_id()))


def _compute_minimizers(batches: Batches, width: int) -> Batches:
    """Yield one row per run of windows sharing a minimizer; ``places`` counts its occurrences."""
    ngram_size = max(1, width // 3)
    for batch in split_batches_by_size(batches):
        words = Words.of(to_utf8_bytes(batch["text"]))
        text_idx, window_starts = words.windows(width)
        min_hashes = ngram_hashes = extend_ngram_hashes(
            words.fingerprints(), ngram_size
        )
        covered = 1
        while (step := min(covered, width - ngram_size + 1 - covered)) > 0:
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        min_hashes = min_hashes[window_starts]
        run_starts = find_run_starts(text_idx, min_hashes)
        run_lengths = np.diff(run_starts, append=len(window_starts))
        # If a run continues after its minimizer leaves the window, the n-gram has occurred again.
        recurs = ngram_hashes[window_starts] == min_hashes
        recurs[run_starts + run_lengths - 1] = False
        start = window_starts[run_starts] - words.bounds[text_idx[run_starts]]
        yield pa.record_batch(
            {
                "minimizer": min_hashes[run_starts].view(np.int64),
                "places": 1 + np.add.reduceat(recurs, run_starts, dtype=np.int64),
                "row_key": batch["row_key"].take(text_idx[run_starts]),
                "start": start.astype(np.int32),
                "end": (start + run_lengths).astype(np.int32),
            }
        )


def _extract_passages(batches: Batches, width: int) -> Batches:
    for batch in split_batches_by_size(batches):
        words = Words.of(to_utf8_bytes(batch["text"]))
        text_idx, start, end = _merge_spans(batch["spans"], words.counts - width + 1)
        base = words.bounds[text_idx]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "row_key": batch["row_key"].take(text_idx),
                "first_word": start,
                "suffixes": end - start,
                "text": pa.array(
                    words.phrases(base + start, base + end + width - 2), pa.binary()
                ),
            }
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        texts = to_utf8_bytes(batch["text"])
        words = Words.of(texts)
        text_idx, start, end = _merge_spans(batch["spans"], words.counts)
        # Remove only a span's trailing whitespace with it, so the adjacent words stay separated.
        byte_offsets = np.append(words.starts, len(words.data))
        byte_spans = (
            byte_offsets[words.bounds[text_idx] + np.stack([start, end])]
            - words.text_starts[text_idx]
        )
        offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        for i in np.flatnonzero(np.diff(offsets)):
            bounds = [
                0,
                *byte_spans[:, offsets[i] : offsets[i + 1]].T.ravel().tolist(),
                None,
            ]
            texts[i] = b"".join(
                texts[i][a:b] for a, b in zip(bounds[::2], bounds[1::2])
            )
        null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(text_idx, end - start, len(batch)).astype(
                    np.int64
                ),
                "spans": pa.ListArray.from_arrays(offsets, spans),
                "text": pa.array(texts, pa.binary(), mask=null_mask).view(pa.string()),
            }
        )


def _merge_spans(
    spans: pa.ListArray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip each row's ``spans`` to its limit and merge them. Return the rows, starts and ends."""
    row = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    start = flat_spans.field("start").to_numpy()
    end = np.minimum(flat_spans.field("end").to_numpy(), limits[row])
    # Pack the row index into the upper bits to merge the spans of all rows in one pass.
    start, end = (np.sort((row << 32 | bound)[start < end]) for bound in (start, end))
    gaps = np.flatnonzero(start[1:] > end[:-1])
    start, end = np.append(start[:1], start[gaps + 1]), np.append(end[gaps], end[-1:])
    return start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF
