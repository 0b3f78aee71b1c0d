"""Execution helpers for the corpus operators: staging, Arrow batches and packed shuffles."""

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ballotstar.llm.batches import find_run_starts
from ballotstar.sources.scratch import new_scratch_path

PACKED_SCHEMA = "group long, records binary"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared scratch storage and read it back, so it survives executor loss.

    The write truncates the lineage, so upstream shuffle files are cleaned up immediately.
    Otherwise a multi-step job would keep the shuffle files of every step on disk.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size suited to wide rows.

    Three copies of each batch are held off-heap. Unless a limit is already configured, this lowers
    Spark's default of 64 MiB per batch to 4 MiB for the whole session.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, str(4 << 20))
    return df.mapInArrow(func, schema)


def hint_shuffle_hash(per_doc_df: DataFrame) -> DataFrame:
    """Hint a narrow per-document table as the build side of a shuffle hash join with the texts.

    The table grows with the corpus, so it is never broadcast, even when small. Its partitions are
    much smaller than those of the texts, which can then be streamed without a sort.
    """
    return per_doc_df.hint("shuffle_hash")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, which executors may not have."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def compute_num_groups(spark: SparkSession, num_items: int, group_size: int) -> int:
    """Return the number of groups needed for ``num_items``, at least one per shuffle partition."""
    return max(
        math.ceil(num_items / group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def pack_records(groups: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-width ``records`` into one ``PACKED_SCHEMA`` row per group to cut row overhead."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order].astype(np.int64)
    records = records.take(order)
    group_starts = find_run_starts(groups)
    offsets = (np.append(group_starts, len(records)) * records.itemsize).astype(
        np.int64
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    packed = pa.Array.from_buffers(pa.large_binary(), len(group_starts), buffers).cast(
        pa.binary()
    )
    return pa.record_batch({"group": groups[group_starts], "records": packed})


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into an array of ``dtype`` records."""
    return np.frombuffer(b"".join(table["records"].to_pylist()), dtype)
