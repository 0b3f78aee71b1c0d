"""Shingling, b-bit MinHash signatures and multi-index hashing for near-duplicate detection."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from ballotstar.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    distinct,
    mix64,
    find_run_starts,
    to_utf8_bytes,
    extend_ngram_hashes,
)


@dataclass(frozen=True)
class MinHashIndex:
    """The similarity threshold and multi-index hashing scheme used to find near-duplicate texts.

    A signature holds the low 16 bits of each of ``chunks * chunk_symbols`` MinHash values. If the
    Hamming distance between two signatures, counted in symbols, is at most ``radius``, some chunk
    has at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet, 2012). Each chunk has one
    key for every way to omit that many symbols, so such a pair is guaranteed to share a key.

    With the defaults, the radius is 79 of 200 symbols. A pair with exactly 75% Jaccard similarity
    has an expected distance of 50 and falls outside the radius with probability 2e-6. At 80%
    similarity, that probability is 1e-10.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 40
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if not 0 <= self.chunk_errors < self.chunk_symbols or self.shingle_words < 1:
            raise ValueError(
                "a key needs at least one symbol, and a shingle at least one word"
            )
        if 100 * self.radius < (100 - self.min_percent) * self.symbols:
            raise ValueError("most pairs at the threshold would lie outside the radius")

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def kept_symbols(self) -> list[tuple[int, ...]]:
        """The positions in a chunk that must match, for each combination of allowed mismatches."""
        return list(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        )

    @property
    def key_count(self) -> int:
        """The number of keys per signature."""
        return self.chunks * len(self.kept_symbols)

    @property
    def keys_shared_at_radius(self) -> float:
        """The expected number of keys shared by two signatures at distance ``radius``."""
        return self.key_count * (1 - self.radius / self.symbols) ** len(
            self.kept_symbols[0]
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle, and one with no words yields none.
        """
        words = Words.of([text.lower() for text in to_utf8_bytes(texts)])
        hashes = words.fingerprints()
        width = self.shingle_words
        shingles = extend_ngram_hashes(hashes, width)
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count < width:
                sets.append(
                    extend_ngram_hashes(hashes[start : start + count], count)
                    + np.uint64(count)
                )
            else:
                text_shingles = np.sort(shingles[start : start + count - width + 1])
                sets.append(text_shingles[find_run_starts(text_shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature per shingle set. Empty sets get an all-zero signature."""
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        values = np.concatenate(sets).astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit values.
        factors = mix64(
            np.arange(1, self.symbols + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(values * factor, offsets) for factor in factors | 1
        ]
        signatures = np.zeros((len(sets), self.symbols), np.uint16)
        signatures[sizes > 0] = np.stack(min_hashes, axis=1)
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of 64-bit bucket keys per signature."""
        position_salts = np.arange(1, self.symbols + 1, dtype=np.uint64) << np.uint64(
            16
        )
        chunks = mix64((signatures + position_salts) * GOLDEN_GAMMA).reshape(
            -1, self.chunks, self.chunk_symbols
        )
        keys = [
            sum(chunks[:, :, symbol] for symbol in subset)
            for subset in self.kept_symbols
        ]
        return np.concatenate(keys, axis=1)

    def join_labels(
        self,
        labels: np.ndarray,
        sets: list[np.ndarray],
        signatures: np.ndarray,
        num_probes: int,
    ) -> np.ndarray:
        """Compare the first ``num_probes`` texts with all later ones and merge matches' ``labels``.

        A pair matches if its signatures are within the radius and the exact Jaccard similarity of
        its shingle sets meets the threshold. Pairs that already share a label are skipped, so a
        cluster of near-duplicates takes about one pass.
        """
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        unique_idx, codes = distinct(np.concatenate(sets))
        encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
        in_probe = np.zeros(len(unique_idx), bool)
        for i in range(min(num_probes, len(labels) - 1)):
            others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            candidates = others[
                (signatures[others] != signatures[i]).sum(axis=1) <= self.radius
            ]
            if len(candidates) == 0:
                continue
            in_probe[encoded_sets[i]] = True
            hits = in_probe[np.concatenate([encoded_sets[j] for j in candidates])]
            in_probe[encoded_sets[i]] = False
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= self.min_percent * (sizes[i] + sizes[candidates] - overlap)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[i])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels
