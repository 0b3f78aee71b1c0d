"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic space.

Each text is represented as a weighted bag of hashed terms: words, word shapes, and the distance
from each trigram to its previous occurrence. The latent space is a truncated SVD of the labelled
sample. The sample's vectors are broadcast, and every document is compared with all of them.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ballotstar.llm.batches import (
    Words,
    mix64,
    expand_group_indices,
    extend_ngram_hashes,
)
from ballotstar.llm.supervision import ConstantModel, TextModel, collect_balanced_sample

WORD_TERMS = 1024
SHAPE_TERMS = 512
SCALE_TERMS = 32
TEXTS_PER_BLOCK = 256

# Uppercase, lowercase and digits each form one class; every other ASCII character has its own.
_BYTE_CLASSES = np.where(np.arange(256) < 128, np.arange(256), ord("a")).astype(
    np.uint64
)
for _members in (string.ascii_uppercase, string.ascii_lowercase, string.digits):
    _BYTE_CLASSES[list(_members.encode())] = ord(_members[0])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    dimensions: int = 64,
    neighbours: int = 9,
) -> TextModel:
    """Fit a model for ``score_documents`` on a sample of the ``labels`` (``doc_id``, ``label``).

    ``max_examples`` and ``max_bytes`` limit the sample size, and therefore the model size. See
    ``collect_balanced_sample`` for how irregular labels are handled. If the sample has only one
    class, every score equals that label; if it is empty, every score is 0.5. An empty text is most
    similar to the shortest examples.
    """
    texts, sample_labels = collect_balanced_sample(
        docs, labels, max_examples, max_bytes
    )
    if len(set(sample_labels)) < 2:
        return ConstantModel.of(sample_labels)
    return NeighbourVote.fit(texts, sample_labels, dimensions, neighbours)


@dataclass(frozen=True)
class NeighbourVote:
    """A k-NN classifier holding the term-to-latent ``projection`` and the training ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls, texts: list[bytes], labels: np.ndarray, dimensions: int, neighbours: int
    ) -> "NeighbourVote":
        """Fit the projection from the top right singular vectors of the IDF-weighted term matrix."""
        term_matrix = np.concatenate(
            [compute_term_weights(block) for block in _split_into_blocks(texts)]
        )
        doc_freq = (term_matrix > 0).sum(axis=0)
        idf = np.sqrt(1 + np.log((1 + len(texts)) / (1 + doc_freq))).astype(np.float32)
        _, eigenvectors = np.linalg.eigh(
            term_matrix.T @ term_matrix * np.outer(idf, idf)
        )
        projection = idf[:, None] * eigenvectors[:, -min(dimensions, len(texts)) :]
        return cls(
            projection,
            _l2_normalize(term_matrix @ projection),
            labels,
            min(neighbours, len(texts)),
        )

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the weighted fraction of positive labels among each text's nearest neighbours.

        Neighbours are weighted by inverse cosine distance. All ties for k-th place are included.
        """
        scores = []
        for block in _split_into_blocks(texts):
            similarities = (
                _l2_normalize(compute_term_weights(block) @ self.projection)
                @ self.vectors.T
            )
            kth_similarity = np.partition(similarities, -self.neighbours, axis=1)[
                :, -self.neighbours, None
            ]
            text_idx, neighbour_idx = np.nonzero(similarities >= kth_similarity)
            weights = 1 / np.maximum(1 - similarities[text_idx, neighbour_idx], 1e-3)
            votes = np.bincount(text_idx, weights * self.labels[neighbour_idx])
            scores.append(votes / np.bincount(text_idx, weights))
        return np.concatenate(scores)


def compute_term_weights(texts: list[bytes]) -> np.ndarray:
    """Return one row per text of square-rooted term frequencies, normalized per feature group."""
    words = Words.of(texts)
    hashes, (text_idx, _) = words.fingerprints(), expand_group_indices(words.counts)
    second_byte_pos = np.minimum(words.starts + 1, words.ends - 1)
    shapes = _bit_length(words.ends - words.starts).astype(np.uint64)
    for position in (words.starts, second_byte_pos, words.ends - 1):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[words.data[position]]

    def vectorize(
        row_idx: np.ndarray, terms: np.ndarray, num_features: int
    ) -> np.ndarray:
        flat_idx = row_idx * num_features + (terms & (num_features - 1)).astype(
            np.int64
        )
        counts = np.bincount(flat_idx, minlength=len(texts) * num_features).reshape(
            -1, num_features
        )
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    # Length is encoded as one term per doubling, so texts of similar length share most length terms.
    return np.hstack(
        [
            vectorize(text_idx, hashes, WORD_TERMS),
            vectorize(text_idx, mix64(shapes), SHAPE_TERMS),
            vectorize(*_compute_trigram_gaps(words, hashes), SCALE_TERMS),
            vectorize(
                *expand_group_indices(_bit_length(words.counts) + 1), SCALE_TERMS
            ),
        ]
    )


def _compute_trigram_gaps(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word trigram's text index and log-scale distance to its previous occurrence."""
    text_idx, starts = words.windows(3)
    trigrams = mix64(
        extend_ngram_hashes(hashes, 3)[starts] + text_idx.astype(np.uint64)
    )
    # Pack the position into the low bits so a single sort groups equal trigrams in position order.
    position_mask = np.uint64((1 << len(trigrams).bit_length()) - 1)
    keys = np.sort(
        trigrams & ~position_mask | np.arange(len(trigrams), dtype=np.uint64)
    )
    positions = (keys & position_mask).astype(np.int64)
    gaps = np.zeros(len(trigrams), np.int64)
    repeat_idx = np.flatnonzero(keys[1:] ^ keys[:-1] <= position_mask)
    gaps[positions[repeat_idx + 1]] = _bit_length(
        positions[repeat_idx + 1] - positions[repeat_idx]
    )
    return text_idx, gaps


def _bit_length(values: np.ndarray) -> np.ndarray:
    """Return the number of binary digits in each value."""
    return np.frexp(values)[1]


def _split_into_blocks(texts: list[bytes]) -> list[list[bytes]]:
    return [
        texts[start : start + TEXTS_PER_BLOCK]
        for start in range(0, len(texts), TEXTS_PER_BLOCK)
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
