"""Test sequence packing with an exact round trip through the tokenizer."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ballotstar.llm.packing import assemble_sequences, pack_documents
from ballotstar.llm.queries import TOKENIZER_FILE
from ballotstar.llm.tokenizing import DocumentEncoder
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def encode_texts(tokenizer_file: Path, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(tokenizer_file, name):
    rng = random.Random(1)
    path = tokenizer_file.with_name(name)
    fragments = [
        *" \n\t\x0b\x1c\x85\xa0'sSΣİe\u0301é1,.^J\u030c\0𝒜한",
        "<|endoftext|>",
        "word" * 12,
        "'ll",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)),
    ]
    encoder = DocumentEncoder(path, end_id=1, cache_words=1500)
    batch = pa.array(texts)
    actual = [
        ids
        for start in range(0, 2001, 500)
        for ids in encoder.encode(batch[start : start + 500])
    ]
    assert [unpack_token_ids(ids.as_py()) for ids in actual] == encode_texts(
        path, texts
    )


def test_packs_each_token_once_and_fills_all_but_last_sequence(spark, tokenizer_file):
    rng = random.Random(2)
    rows = [
        *((n, prose(rng, rng.randrange(90))) for n in range(40)),
        *make_edge_case_rows(),
    ]
    segments = pack_documents(
        documents(spark, rows), tokenizer_file, sequence_length=64
    ).collect()

    ids_by_document, position = defaultdict(list), 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        ids = ids_by_document[segment.doc_id, segment.doc_position, segment.doc_tokens]
        assert (segment.sequence_id, segment.offset) == divmod(position, 64)
        assert segment.start == len(ids) and 0 < segment.length <= 64 - segment.offset
        ids += unpack_token_ids(segment.ids)
        position += segment.length
    expected = encode_texts(tokenizer_file, [text for _, text in rows])
    assert sort_rows(
        (doc_id, count, ids) for (doc_id, _, count), ids in ids_by_document.items()
    ) == sort_rows((doc_id, len(ids), ids) for (doc_id, _), ids in zip(rows, expected))


@pytest.mark.parametrize(
    ("count", "last"), [(11, [1, 1, 1, 7, 7, 7, 7, 7]), (12, [1, 1, 1, 1])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, tokenizer_file, count, last
):
    segments_df = pack_documents(
        documents(spark, [(n, "") for n in range(count)]), tokenizer_file, 8
    )
    full, short = (
        assemble_sequences(segments_df, 8, pad_id=7).orderBy("sequence_id").collect()
    )
    assert unpack_token_ids(full.ids) == [1] * 8 and unpack_token_ids(short.ids) == last
    assert [boundary.offset for boundary in full.boundaries] == list(range(8))


def test_empty_input_returns_no_segments(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file).collect() == []
