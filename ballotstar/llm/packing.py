"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes the documents and computes token offsets within each partition. A prefix
sum of the partition totals gives each partition's global offset, and the second pass splits at
every multiple of the sequence length. Tokens are never shuffled, and only the final sequence can be
short.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.llm.batches import split_batches_by_size
from ballotstar.llm.columns import id_and_text_columns
from ballotstar.llm.execution import Batches, broadcast, map_batches, stage
from ballotstar.llm.tokenizing import TOKEN_ID_BYTES, DocumentEncoder


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize and pack documents, returning one row per segment (a document's part of a sequence).

    Returns:
        ``doc_id``; ``start``, the segment's token offset within the document; ``length``;
        ``doc_tokens``; ``sequence_id`` and ``offset``, both contiguous from 0; ``doc_position``, the
        document's global token offset; and the segment's token ``ids`` as little-endian unsigned
        32-bit integers.

    Documents are concatenated in input order, each terminated by ``end_id``. A null or empty text
    yields only that token, and a long text spans as many sequences as needed. Every row is packed,
    including duplicates and rows with a null id; ``doc_position`` distinguishes them. Other columns
    are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = broadcast(docs.sparkSession, DocumentEncoder(tokenizer_file, end_id))
    tokenized = stage(
        map_batches(
            docs.select(*id_and_text_columns()).withColumn(
                "text", F.make_valid_utf8("text")
            ),
            partial(_tokenize_batches, encoder=encoder),
            "doc_id long, partition int, before long, doc_tokens long, ids binary",
        )
    )
    docs_with_offsets = tokenized.select(
        "doc_id",
        "doc_tokens",
        "ids",
        (_partition_token_offset(tokenized) + F.col("before")).alias("doc_position"),
    )
    return _split_at_sequence_boundaries(docs_with_offsets, sequence_length)


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into one row per training sequence.

    Returns:
        ``sequence_id``, ``n_tokens``, the ordered ``boundaries`` (offset, doc_id, start, length),
        and ``ids``. A short sequence is padded with ``pad_id`` unless its length is a power of
        two.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids,
        sequence_length * TOKEN_ID_BYTES,
        F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("parts", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _tokenize_batches(batches: Batches, encoder: Broadcast) -> Batches:
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in split_batches_by_size(batches, 4 << 20):
        ids = encoder.value.encode(batch["text"])
        token_counts = (
            pc.binary_length(ids).to_numpy().astype(np.int64) // TOKEN_ID_BYTES
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "partition": np.full(len(batch), partition_id, np.int32),
                "before": running_total + np.cumsum(token_counts) - token_counts,
                "doc_tokens": token_counts,
                "ids": ids,
            }
        )
        running_total += token_counts.sum()


def _partition_token_offset(tokenized: DataFrame) -> Column:
    """Return the token count of all preceding partitions. Collects one total per partition."""
    totals = dict(tokenized.groupBy("partition").sum("doc_tokens").collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.get(
        F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>"),
        "partition",
    )


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, sequence_length: int
) -> DataFrame:
    def to_sequence_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(sequence_length))

    # Taking the length of ids here makes the generated code read them once, not once per segment.
    doc_start = F.col("doc_position")
    doc_end = doc_start + F.call_function("div", F.length("ids"), F.lit(TOKEN_ID_BYTES))
    sequence_ids = F.explode(
        F.sequence(to_sequence_id(doc_start), to_sequence_id(doc_end - 1))
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    return docs_with_offsets.withColumn("sequence_id", sequence_ids).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "doc_position",
        F.substring("ids", start * TOKEN_ID_BYTES + 1, length * TOKEN_ID_BYTES).alias(
            "ids"
        ),
    )
