"""Toxicity scoring using a bidirectional GRU with attention pooling.

Each word is lowercased, stripped of punctuation, and represented by a word embedding concatenated
with a character n-gram embedding, so that unseen variants of a known insult are recognized. A text
is split into overlapping windows, and its score is the maximum over all of them. Labels are only
available per document, so training also uses each document's highest-scoring window: the most
likely insult in a toxic document, and the hardest negative in a clean one.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ballotstar.llm.batches import (
    Words,
    distinct,
    mix64,
    find_run_starts,
    expand_group_indices,
)
from ballotstar.llm.recurrent import Pass, Weights, init_gru_weights, sigmoid
from ballotstar.llm.supervision import ConstantModel, TextModel, collect_balanced_sample

# Window size and stride are measured in words, n-gram lengths in bytes.
WINDOW, STRIDE = 128, 96
NGRAM_BYTE_LENGTHS = (4, 8)
# Words and n-grams are hashed into separate embedding tables of 2**ROW_BITS rows each.
ROW_BITS, EMBEDDING, HIDDEN = 20, 4, 8
WINDOWS_PER_BLOCK = 512
# Number of (clean, toxic) texts per training step, and the maximum number of windows per text.
STEP_TEXTS, STEP_WINDOWS = (32, 8), 8
LEARNING_RATE = 0.03
LABEL_NOISE = 0.03
HEAD_START = 3.0

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 16 << 20,
    steps: int = 150,
    seed: int = 0,
) -> TextModel:
    """Fit a model for ``score_documents`` on a sample of the ``labels`` (``doc_id``, ``label``).

    ``max_examples`` and ``max_bytes`` limit the sample; the model size is always 34 MB. Invalid or
    conflicting labels are handled as in ``collect_balanced_sample``, and examples without words are
    dropped. If only one class remains, every score equals its label, or 0.5 if the sample is empty.
    Otherwise a text without words scores 0.
    """
    texts, targets = collect_balanced_sample(docs, labels, max_examples, max_bytes)
    nonempty_idx = [i for i, text in enumerate(texts) if _normalize_text(text).strip()]
    if len(set(targets[nonempty_idx])) < 2:
        return ConstantModel.of(targets[nonempty_idx])
    return ToxicityNetwork.fit(
        [texts[i] for i in nonempty_idx], targets[nonempty_idx], steps, seed
    )


@dataclass(frozen=True)
class Spellings:
    """Embedding indices for each word: one entry in ``word_rows`` and ``lengths`` n-gram rows."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words, hashes: np.ndarray, indices: np.ndarray) -> "Spellings":
        """Compute the embedding indices of the words at ``indices``.

        One n-gram of each length ends at every byte of a word, truncated at the start of the word.
        """
        lengths = words.ends[indices] - words.starts[indices]
        word_idx, byte_offset = expand_group_indices(lengths)
        end = words.starts[indices][word_idx] + byte_offset + 1
        sizes = np.minimum(byte_offset[:, None] + 1, NGRAM_BYTE_LENGTHS)
        ngrams = words.read(end[:, None] - sizes, sizes).ravel()
        rows = (
            (values >> 64 - ROW_BITS).view(np.int64)
            for values in (hashes[indices], mix64(ngrams))
        )
        return cls(*rows, lengths * len(NGRAM_BYTE_LENGTHS))

    def embed(self, weights: Weights) -> np.ndarray:
        """Return one input vector per word."""
        offsets = np.cumsum(self.lengths) - self.lengths
        ngram_sums = np.add.reduceat(
            weights["grams"].take(self.gram_rows, axis=0), offsets
        )
        word_embeddings = weights["words"].take(self.word_rows, axis=0)
        return np.hstack([word_embeddings, ngram_sums * self._damping])

    def gradients(
        self, input_grads: np.ndarray
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the row indices in use and their gradients for both embedding tables."""
        ngram_grads = np.repeat(
            input_grads[:, EMBEDDING:] * self._damping, self.lengths, axis=0
        )
        return {
            "words": _sum_gradients_by_row(self.word_rows, input_grads[:, :EMBEDDING]),
            "grams": _sum_gradients_by_row(self.gram_rows, ngram_grads),
        }

    @property
    def _damping(self) -> np.ndarray:
        return (self.lengths[:, None] ** -0.5).astype(np.float32)


@dataclass(frozen=True)
class ToxicityNetwork:
    """A toxicity classifier consisting of the embedding tables and the recurrent layer."""

    weights: Weights

    @classmethod
    def fit(
        cls, texts: list[bytes], labels: np.ndarray, steps: int, seed: int
    ) -> "ToxicityNetwork":
        """Minimize cross-entropy with Adam, using mini-batches with a fixed class ratio."""
        rng = np.random.default_rng(seed)
        network = cls(_init_layer(rng) | _init_embeddings(texts, labels))
        optimizer = _SparseAdam(network.weights)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(steps):
            batch = np.concatenate(list(map(rng.choice, class_indices, STEP_TEXTS)))
            gradients = network._gradients(
                [texts[i] for i in batch], labels[batch], rng
            )
            optimizer.step(gradients, LEARNING_RATE * (1 - step / steps))
        return network

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows."""
        words = _split_normalized_words(texts)
        text_idx, positions = windows(words)
        logits = self._logits(words, words.fingerprints(), positions)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, text_idx, sigmoid(logits.astype(np.float64)))
        return scores

    def _logits(
        self, words: Words, hashes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        unique_idx, codes = distinct(hashes[positions.ravel()])
        vectors = Spellings.of(words, hashes, positions.ravel()[unique_idx]).embed(
            self.weights
        )
        codes = codes.reshape(positions.shape)
        logits = np.empty(len(positions), np.float32)
        for start in range(0, len(positions), WINDOWS_PER_BLOCK):
            block = slice(start, start + WINDOWS_PER_BLOCK)
            inputs = vectors.take(codes[block].T, axis=0)
            logits[block] = Pass.run(
                self.weights, inputs, positions[block].T >= 0
            ).logits
        return logits

    def _gradients(
        self, texts: list[bytes], labels: np.ndarray, rng: np.random.Generator
    ) -> dict:
        """Return each weight array's affected rows and gradients for the top-scoring windows.

        The windows of a long text are resampled on every call, so all steps have a similar cost.
        """
        words = _split_normalized_words(texts)
        hashes, (text_idx, positions) = words.fingerprints(), windows(words)
        shuffled = np.lexsort((rng.random(len(text_idx)), text_idx))
        sampled = shuffled[
            expand_group_indices(np.bincount(text_idx))[1] < STEP_WINDOWS
        ]
        text_idx = text_idx[sampled]
        positions = positions[sampled]
        score_order = np.lexsort((-self._logits(words, hashes, positions), text_idx))
        top_windows = positions[score_order[find_run_starts(text_idx)]].T
        # Any part of a clean text is clean. Truncate some so short texts are not learned as toxic.
        for column in np.flatnonzero(labels == 0)[::4]:
            top_windows[int(WINDOW ** rng.random()) :, column] = -1

        features = Spellings.of(words, hashes, top_windows.ravel())
        inputs = features.embed(self.weights).reshape(*top_windows.shape, -1)
        forward = Pass.run(self.weights, inputs, top_windows >= 0, learn=True)
        toxic_probs = sigmoid(forward.logits)
        label_probs = np.where(labels, toxic_probs, 1 - toxic_probs)
        # Labels are noisy, so down-weight those that the network confidently contradicts.
        errors = (
            (toxic_probs - labels) * label_probs / (label_probs + LABEL_NOISE)
        ).astype(np.float32)
        weight_grads, input_grads = forward.gradients(errors / len(labels))
        layer_grads = {
            name: (slice(None), gradient) for name, gradient in weight_grads.items()
        }
        return layer_grads | features.gradients(
            input_grads.reshape(top_windows.size, -1)
        )


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping windows that cover all words.

    Returns:
        Each window's text index, and its word positions padded with -1.
    """
    counts = words.counts
    extra_windows = np.maximum(counts - WINDOW + STRIDE - 1, 0) // STRIDE
    text_idx, window_idx = expand_group_indices(
        np.where(counts > 0, 1 + extra_windows, 0)
    )
    start = np.minimum(window_idx * STRIDE, np.maximum(counts[text_idx] - WINDOW, 0))
    offsets = start[:, None] + np.arange(WINDOW)
    return text_idx, np.where(
        offsets < counts[text_idx, None], words.bounds[text_idx, None] + offsets, -1
    )


def _normalize_text(text: bytes) -> bytes:
    return (
        text.decode(errors="replace").lower().encode().translate(_PUNCTUATION_TO_SPACE)
    )


def _split_normalized_words(texts: list[bytes]) -> Words:
    return Words.of([_normalize_text(text) for text in texts])


def _init_layer(rng: np.random.Generator) -> Weights:
    """Initialize random weights, with one unit per direction attending to the first feature.

    The embeddings store their initial toxicity signal in that feature. Without this warm start, the
    top-scoring window of a toxic text would be arbitrary early in training.
    """
    weights = init_gru_weights(2 * EMBEDDING, HIDDEN, rng)
    weights["input"][:, ::HIDDEN, ::EMBEDDING] = 1
    weights["attention"][::HIDDEN] = weights["output"][::HIDDEN] = HEAD_START
    weights["output_bias"] -= HEAD_START
    return weights


def _init_embeddings(texts: list[bytes], labels: np.ndarray) -> Weights:
    """Initialize each embedding row from how overrepresented it is in toxic texts."""
    doc_freqs = {
        name: np.zeros((2, 1 << ROW_BITS), np.float32) for name in ("words", "grams")
    }
    for text, label in zip(texts, labels):
        words = _split_normalized_words([text])
        features = Spellings.of(
            words, words.fingerprints(), np.arange(len(words.starts))
        )
        doc_freqs["words"][label, features.word_rows] += 1
        doc_freqs["grams"][label, features.gram_rows] += 1
    tables = {}
    for name, (clean, toxic) in doc_freqs.items():
        # Subtract two standard deviations from the count, and require over twice the expected rate.
        lift = (toxic - 2 * np.sqrt(toxic)) / ((clean + 1) * toxic.sum() / clean.sum())
        tables[name] = np.zeros((len(clean), EMBEDDING), np.float32)
        tables[name][:, 0] = np.log(np.maximum(lift / 2, 1))
    return tables


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(rows, kind="stable")
    run_starts = find_run_starts(rows[order])
    return rows[order[run_starts]], np.add.reduceat(gradients[order], run_starts)


class _SparseAdam:
    """Adam optimizer (Kingma and Ba, 2015) that updates only the rows that have a gradient."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: dict, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for name, (rows, gradient) in gradients.items():
            mean, mean_square = self._moments[name]
            mean[rows] += 0.1 * (gradient - mean[rows])
            mean_square[rows] += 0.01 * (gradient * gradient - mean_square[rows])
            # A large epsilon keeps a rare word's small gradient from being scaled to a full step.
            self._weights[name][rows] -= (
                learning_rate * mean[rows] / (np.sqrt(mean_square[rows]) + 1e-3)
            )
