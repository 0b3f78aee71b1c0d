"""Encode documents as token ids, with a cache so that each distinct word is tokenized only once."""

import re
from array import array
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_BYTES = 4

# A plain word is a stem of Latin letters with at most one trailing punctuation mark.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKS = ".,;:!?"
_MAX_CACHED_WORD_LENGTH = 32
_WHITESPACE_TEST_TEXT = " One  two,\tthree's\r\n42 é.\x0b\x0c"


class DocumentEncoder:
    """Encodes texts with a tokenizer file from the ``tokenizers`` library, and appends ``end_id``.

    The file is loaded when the encoder is constructed, so executors do not need a copy. Two fast
    paths are enabled if test inputs show that they reproduce the tokenizer's output; otherwise
    whole texts are passed to the tokenizer.

    - If it splits on whitespace and discards it, a text's ids are the concatenated ids of its
      words. These are cached, up to ``cache_words`` entries at a time.
    - If it is also case-insensitive and splits off punctuation, ``Word,`` and ``word`` share a
      cache entry, and the stem is passed directly to the tokenizer's model, which is much faster
      than the full pipeline.
    """

    def __init__(self, tokenizer_file: str, end_id: int, cache_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = end_id.to_bytes(TOKEN_ID_BYTES, "little")
        self._cache: dict[str, bytes] = {}
        self._cache_words = cache_words

        letters = re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in letters
        }
        per_word_ids = b"".join(map(self._ids, _WHITESPACE_TEST_TEXT.split()))
        self._by_word = self._ids(_WHITESPACE_TEST_TEXT) == per_word_ids
        self._by_stem = all(
            self._ids(f"Ab{letter}{mark}")
            == self._stem_ids(f"ab{letter}") + self._ids(mark)
            for letter in letters
            for mark in _MARKS
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as little-endian uint32 bytes, treating null as empty."""
        texts = texts.fill_null("")
        if self._by_word:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.values.dictionary_encode()
            word_ids = self._encode_words(words.dictionary).take(words.indices)
            ids = pc.binary_join(
                pa.ListArray.from_arrays(word_lists.offsets, word_ids), b""
            )
        else:
            ids = pa.array(map(self._ids, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._by_stem:
            return self._remembered(words, self._ids)
        is_plain = pc.match_substring_regex(words, f"^{_LETTER}+[{_MARKS}]?$")
        stems = pc.ascii_lower(pc.ascii_rtrim(words, _MARKS))
        has_punctuation = pc.not_equal(pc.binary_length(stems), pc.binary_length(words))
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(words, -1), ""
        )
        return pc.binary_join_element_wise(
            self._remembered(pc.if_else(is_plain, stems, ""), self._stem_ids),
            self._remembered(pc.if_else(is_plain, punctuation, words), self._ids),
            b"",
        )

    def _remembered(self, words: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        cache = self._cache
        dict_encoded = words.dictionary_encode()
        if len(cache) > self._cache_words:
            cache.clear()
        vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(cache.get, vocabulary))
        for i in [i for i, ids in enumerate(token_ids) if ids is None]:
            word = vocabulary[i]
            token_ids[i] = encode(word)
            # Long strings rarely recur, and caching them would make memory use unbounded.
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = token_ids[i]
        return pa.array(token_ids, pa.binary()).take(dict_encoded.indices)

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _stem_ids(self, stem: str) -> bytes:
        tokens = self._tokenizer.model.tokenize(stem.translate(self._spelling))
        return array("I", [token.id for token in tokens]).tobytes()

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text
