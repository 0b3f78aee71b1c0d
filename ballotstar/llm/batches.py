"""Vectorised tokenisation of text batches, and 64-bit hashing of words and n-grams."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the finalizer multipliers, and the golden ratio as an odd 64-bit integer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of roughly ``max_bytes`` of text."""
    for batch in batches:
        # Add a fixed per-row overhead, since even a row with empty text uses memory.
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 256
        )
        offsets = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for offset, length in zip(offsets, np.diff(offsets, append=len(batch))):
            yield batch.slice(offset, length)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, mapping nulls to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as offsets into a flat byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word index ``bounds[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Tokenise ``texts`` on ASCII whitespace."""
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def fingerprints(self) -> np.ndarray:
        """Hash the full contents of each word in eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(self.read(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        group_idx, block_idx = expand_group_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[group_idx]
        offsets = 8 * (block_idx + 1)
        blocks = self.read(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
        np.add.at(hashes, word_idx, mix64(mix64(blocks) + offsets.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``width``-word window in a text."""
        text_idx, position = expand_group_indices(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_idx, self.bounds[text_idx] + position

    def phrases(self, first_idx: np.ndarray, last_idx: np.ndarray) -> list[bytes]:
        """Return the text of each inclusive word range from ``first_idx`` to ``last_idx``."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(
                self.starts[first_idx].tolist(), self.ends[last_idx].tolist()
            )
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 ``values``."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def extend_ngram_hashes(
    hashes: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Extend ``current_width``-gram hashes to ``width``-gram hashes wherever a full n-gram fits.

    Hashes of different widths must not be compared: ``a b c`` and ``a b b c`` are built from the
    same two bigrams and would collide.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given contiguous group sizes, return each item's group index and offset within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``hashes``, returning one index per distinct value and each item's code."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return unique_idx, codes
