"""Tests for the quality and toxicity classifiers on held-out data. All toxic words are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotstar.llm import toxicity
from ballotstar.llm.batches import Words
from ballotstar.llm.quality_classifier import (
    NeighbourVote,
    fit_quality_model,
    compute_term_weights,
)
from ballotstar.llm.queries import quality_scores, read_table, toxicity_scores
from ballotstar.llm.recurrent import Pass, init_gru_weights
from ballotstar.llm.supervision import collect_balanced_sample, score_documents
from ballotstar.llm.toxicity import fit_toxicity_model
from tests.builders import make_df
from tests.checks import collect_sorted
from tests.llm.corpora import documents, make_edge_case_rows, prose

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (quality_scores, "quality", 0.95),
        (toxicity_scores, "toxic", 0.85),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, data_root, query, label, least
):
    data_dir = str(data_root / "sf0.1")
    scores = query(spark, data_dir).toPandas()
    assert len(scores) == read_table(spark, data_dir).count()
    assert scores["score"].between(0, 1).all()
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    assert (held_out["predicted"] == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= least


def test_scores_ignore_held_out_labels_language_and_source(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    docs, labels = (
        read_table(spark, data_dir, name).toPandas() for name in ("documents", "labels")
    )
    is_held_out = [zlib.crc32(b"%d" % n) % 3 == 1 for n in labels["doc_id"]]
    labels.loc[is_held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == collect_sorted(
        quality_scores(spark, data_dir)
    )


def insulting(chance: random.Random, count: int) -> str:
    words = prose(chance, count).split() + [
        f"zorgle{prose(chance, 1, 50)}" for _ in range(3)
    ]
    return " ".join(chance.sample(words, len(words)))


def test_detects_unseen_toxic_words_at_end_of_long_text(spark):
    rng = random.Random(18)
    train_rows = [
        (n, (insulting if n % 2 else prose)(rng, rng.randrange(5, 200)))
        for n in range(200)
    ]
    labels = make_df(
        spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)] + [(9000, 1), (9002, 0)]
    )
    model = fit_toxicity_model(
        documents(spark, train_rows + make_edge_case_rows()), labels, steps=50
    )
    test_rows = [
        (1, f"{prose(rng, 30_000)} ZORGLEX! zorglewump, Zorgles."),
        *make_edge_case_rows(),
    ]
    scores = collect_sorted(score_documents(documents(spark, test_rows), model))
    assert len(scores) == len(test_rows)
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [1]
    assert {(9000, 0.0), (9001, 0.0), (9002, 0.0)} <= set(scores)


def test_sliding_windows_overlap_and_cover_every_word():
    word_counts = [0, 1, toxicity.WINDOW, toxicity.WINDOW + 1, 1000]
    words = Words.of([b"w " * count for count in word_counts])
    text_indices, positions = toxicity.windows(words)
    for index in range(len(word_counts)):
        text_windows = positions[text_indices == index]
        assert set(text_windows.ravel()) - {-1} == set(
            range(*words.bounds[index : index + 2])
        )
        assert (
            text_windows[:-1, -1] - text_windows[1:, 0] + 1
            >= toxicity.WINDOW - toxicity.STRIDE
        ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(19)
    weights = {name: w.astype(float) for name, w in init_gru_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 2, 3))
    logit_grads = np.array([1.0, -2.0])
    mask = np.arange(5)[:, None] < [5, 3]
    weight_grads, input_grads = Pass.run(weights, inputs, mask, learn=True).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = Pass.run(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                Pass.run(weights, inputs, mask).logits @ logit_grads - base_loss
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_blockwise_knn_matches_brute_force():
    rng = random.Random(20)
    texts = [prose(rng, rng.randrange(3, 40), 30).encode() for _ in range(700)]
    model = NeighbourVote.fit(
        texts[:100], np.arange(100) % 2, dimensions=20, neighbours=5
    )
    expected = []
    for text in texts[100:]:
        embedding = compute_term_weights([text])[0] @ model.projection
        similarities = model.vectors @ embedding / np.linalg.norm(embedding)
        nearest = np.argsort(-similarities)[:5]
        weights = 1 / np.maximum(1 - similarities[nearest], 1e-3)
        expected.append(np.average(model.labels[nearest], weights=weights))
    np.testing.assert_allclose(model.score(texts[100:]), expected, atol=1e-3)


def test_quality_model_scores_edge_case_rows(spark):
    rng = random.Random(21)
    rows = [
        (n, prose(rng, 80) if n % 2 else "BUY!! " * (n % 7)) for n in range(40)
    ] + make_edge_case_rows()
    docs = documents(spark, rows)
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
    scores = collect_sorted(score_documents(docs, fit_quality_model(docs, labels)))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9000] == dict(scores)[9001] < 0.5 < dict(scores)[9004]


def test_sample_is_bounded_and_excludes_conflicting_or_invalid_labels(spark):
    docs = documents(spark, [(n, "x" * 10) for n in range(60)] + [(0, "y" * 10)])
    noisy_labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (99, 0)],
    )
    texts, labels = collect_balanced_sample(docs, noisy_labels, 100, 1000)
    assert (texts, list(labels)) == ([b"y" * 10], [1])
    imbalanced_labels = docs.select(
        "doc_id", (F.col("doc_id") < 5).cast("int").alias("label")
    )
    assert np.bincount(
        collect_balanced_sample(docs, imbalanced_labels, 20, 1000)[1]
    ).tolist() == [10, 5]
    assert np.bincount(
        collect_balanced_sample(docs, imbalanced_labels, 20, 60)[1]
    ).tolist() == [3, 3]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_are_constant_when_a_class_is_missing(spark, fit):
    docs = documents(spark, [(1, "a"), (2, None)])
    empty_docs = documents(spark, [])
    model = fit(docs, make_df(spark, LABEL_SCHEMA, [(1, 1)]))
    assert collect_sorted(score_documents(docs, model)) == [(1, 1.0), (2, 1.0)]
    model = fit(empty_docs, make_df(spark, LABEL_SCHEMA, []))
    assert (
        list(model.score([b""])) == [0.5]
        and score_documents(empty_docs, model).collect() == []
    )
