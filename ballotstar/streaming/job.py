"""Shared streaming job logic: startup, checkpoint recovery and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotstar.functions.conditions import all_of
from ballotstar.operators.relational import columns_except
from ballotstar.sources.store import Draft, Store

# Without a watermark, state is unbounded. RocksDB keeps it off-heap and uploads only the changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}


def batch_timestamp() -> Column:
    """Return the timestamp identifying a micro-batch. Spark logs it, so it is stable on replay."""
    return F.current_timestamp()


def deduplicate_stream(stream_df: DataFrame, shared: Sequence[str] = ()) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines
    them before the shuffle, and its state records whether another batch contained the row.

    Args:
        shared: grouping columns common to small groups of rows. They are shuffled and stored once
            per group, along with the set of the group's values for the remaining columns.
    """
    timestamped_df = stream_df.withColumn("_batch", batch_timestamp())
    value_cols = columns_except(stream_df, shared)
    if not shared or not value_cols:
        is_new = (F.min("_batch") == F.max("_batch")).alias("_new")
        return (
            timestamped_df.groupBy(*stream_df.columns)
            .agg(is_new)
            .filter("_new")
            .drop("_new")
        )
    return (
        timestamped_df.groupBy(*shared)
        .agg(
            F.sort_array(F.collect_set(F.struct(*value_cols, "_batch"))).alias("_seen")
        )
        .withColumn("_now", batch_timestamp())
        .select(
            *shared,
            F.inline(_entries_new_in_batch(F.col("_seen"), value_cols, F.col("_now"))),
        )
        .select(*stream_df.columns)
    )


def _entries_new_in_batch(
    entries: Column, columns: Sequence[str], batch_ts: Column
) -> Column:
    """Return the entries seen only in this batch. The input is sorted, so duplicates are adjacent."""

    def is_new(entry: Column, i: Column) -> Column:
        def equals(other: Column) -> Column:
            return other.isNotNull() & all_of(
                entry[c].eqNullSafe(other[c]) for c in columns
            )

        is_duplicate = equals(F.get(entries, i - 1)) | equals(F.get(entries, i + 1))
        return (entry["_batch"] == batch_ts) & ~is_duplicate

    return F.filter(entries, is_new)


class StreamJob(ABC):
    """Base class for resumable streaming jobs whose tables and checkpoint live in ``output_dir``.

    Each micro-batch is written as one atomic commit that includes the batch ID. When Spark replays
    a batch after a failure, the job can therefore tell whether it has already been applied.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.store = Store(spark, output_dir)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the rows and columns that ``apply`` needs."""

    @abstractmethod
    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        """Write the changes from one micro-batch to ``draft``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"30 seconds"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        writer = writer.foreachBatch(self.commit_batch).trigger(**trigger)
        with _use_state_store_settings(self.spark):
            return writer.start(
                checkpointLocation=f"{self.store.folder.path}/_progress"
            )

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, unless ``batch_id`` has already been committed."""
        if batch_id <= self.store.current().notes.get("last_batch", -1):
            # Consume the batch anyway: Spark only updates its state store as the batch is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.commit() as draft:
            self.apply(draft, batch_df)
            draft.notes["last_batch"] = batch_id


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
