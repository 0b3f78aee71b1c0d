"""Shared utilities for the two classifiers: holdout split, bounded training sample and scoring."""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.llm.batches import split_batches_by_size, to_utf8_bytes
from ballotstar.llm.columns import id_and_text_columns, text_or_empty
from ballotstar.llm.execution import Batches, broadcast, map_batches, stage


class TextModel(Protocol):
    """A fitted model whose size is independent of the corpus size."""

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return a score from 0 to 1 for each text, independent of the other texts."""


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model for training data that does not contain both classes."""

    value: float

    @classmethod
    def of(cls, labels: np.ndarray) -> "ConstantModel":
        """Create a model that predicts the only observed label, or 0.5 if there are no labels."""
        return cls(float(labels[0]) if len(labels) else 0.5)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the same score for every text."""
        return np.full(len(texts), self.value)


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set; false for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def collect_balanced_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect a sample of full texts and their labels to the driver.

    Each class gets half of ``max_examples`` and ``max_bytes``. ``labels`` has ``doc_id`` and
    ``label`` columns. Labels other than 0 and 1 are ignored, and ids with conflicting labels are
    excluded. Sampling uses a hash of the id, so it is deterministic. If several texts share an id,
    the lexicographically greatest is used.
    """
    doc_labels = (
        labels.filter(F.col("label").cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    hashed_labels = doc_labels.withColumn("draw", F.xxhash64("doc_id"))
    negatives, positives = (
        hashed_labels.filter(F.col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    sampled_docs = stage(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .filter(F.octet_length("text") <= max_bytes // 2)
        .groupBy("label", "draw", "doc_id")
        .agg(F.max("text").alias("text"))
    )
    sample = (
        _limit_to_byte_budget(sampled_docs, max_bytes // 2).toArrow().sort_by("doc_id")
    )
    return to_utf8_bytes(sample["text"]), sample["label"].to_numpy().astype(np.int64)


def _limit_to_byte_budget(sampled_docs: DataFrame, max_bytes: int) -> DataFrame:
    """Keep each label's texts, in ``draw`` order, up to a total of ``max_bytes``.

    Only the sizes are collected to find the cutoff, so texts beyond it never reach the driver.
    """
    sizes = sampled_docs.select("draw", "label", F.octet_length("text")).collect()
    bytes_used = Counter()
    for sort_key, label, size in sorted(sizes):
        if bytes_used[label] <= max_bytes < bytes_used[label] + size:
            sampled_docs = sampled_docs.filter(
                (F.col("label") != label) | (F.col("draw") < sort_key)
            )
        bytes_used[label] += size
    return sampled_docs


def score_documents(docs: DataFrame, model: TextModel) -> DataFrame:
    """Score each row's full text with ``model``, and return ``doc_id`` and ``score``.

    A null text is scored as an empty string. Every row is scored, including duplicates and rows
    with a null id. Other columns are ignored, and an empty input returns no rows.
    """
    texts = docs.select(*id_and_text_columns())
    broadcast_model = broadcast(docs.sparkSession, model)
    return map_batches(
        texts,
        partial(_score_batches, model=broadcast_model),
        "doc_id long, score double",
    )


def _score_batches(batches: Batches, model: Broadcast) -> Batches:
    for batch in split_batches_by_size(batches, 1 << 20):
        scores = model.value.score(to_utf8_bytes(batch["text"])).astype(np.float64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
