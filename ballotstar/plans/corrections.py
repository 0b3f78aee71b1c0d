"""Upsert recounts and resent rows to maintain the latest count per section and ballot number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import extraction_timestamp, vote_count
from ballotstar.model import BALLOT_NUMBER, VOTE_COUNT, RACE_KEY, SECTION, YEAR
from ballotstar.operators.concurrency import run_concurrently
from ballotstar.operators.portions import Portions, group_split_id
from ballotstar.operators.relational import last_per_key
from ballotstar.sources.store import PartitionLayout, Snapshot, Store
from ballotstar.sources.tables import VOTES

COUNT_KEY = (*RACE_KEY, *SECTION, BALLOT_NUMBER)
REPORTED_AT = "stamped_at"

CURRENT_COUNTS_TABLE = "current_counts"
UNKEYED_VOTES_TABLE = "unkeyed_votes"
YEAR_LAYOUT = PartitionLayout({"year": YEAR})
# A section reports all its offices together, so partitioning by office would only add files.
SECTION_BUCKET_LAYOUT = PartitionLayout(
    YEAR_LAYOUT.levels, bucket_by=SECTION, buckets=8
)


def extract_count_reports(votes_df: DataFrame) -> DataFrame:
    """Select the key, vote count and extraction timestamp of rows with no null key columns."""
    return votes_df.filter(all_not_null(*COUNT_KEY)).select(
        *COUNT_KEY,
        vote_count().alias(VOTE_COUNT),
        extraction_timestamp().alias(REPORTED_AT)
    )


def get_latest_counts(
    reports_df: DataFrame, layout: PartitionLayout = SECTION_BUCKET_LAYOUT
) -> DataFrame:
    """Return the latest report for each key, breaking ties by the highest count.

    Unparseable timestamps and null counts sort lowest. The result is independent of arrival
    order, so it can be computed incrementally.

    A single shuffle co-locates both the reports for each key and the rows for each output file
    of ``layout``.
    """
    salted_df = reports_df.withColumn(
        "_piece", group_split_id(reports_df, layout.partition(), SECTION)
    )
    key_cols = [*COUNT_KEY, "_piece"]
    latest_df = Portions.of(salted_df, ["_piece"]).reduce(
        salted_df,
        lambda df: last_per_key(
            df, key_cols, [REPORTED_AT, VOTE_COUNT], runs=[YEAR, *SECTION]
        ),
    )
    return latest_df.drop("_piece")


def merge_corrections(
    store: Store, votes_df: DataFrame, layout: PartitionLayout = SECTION_BUCKET_LAYOUT
) -> Snapshot:
    """Idempotently upsert a batch of vote rows into the current counts table.

    Only buckets containing the batch's sections are rewritten. The first batch's ``layout`` fixes
    the bucket count; choose it so that each bucket holds a few files. Rows with a null key column
    cannot be matched, so they are deduplicated and appended to a separate table.
    """
    reports_df, null_key_df = extract_count_reports(votes_df), votes_df.filter(
        ~all_not_null(*COUNT_KEY)
    )
    with store.commit() as transaction:
        layout = transaction.layout_of(CURRENT_COUNTS_TABLE, layout)
        affected_partitions = layout.partitions_of(reports_df)
        if CURRENT_COUNTS_TABLE in transaction:
            reports_df = reports_df.unionByName(
                transaction.read(CURRENT_COUNTS_TABLE, affected_partitions)
            )
            null_key_df = null_key_df.subtract(transaction.read(UNKEYED_VOTES_TABLE))
        counts_df = get_latest_counts(reports_df, layout)
        run_concurrently(
            store.spark,
            lambda: transaction.replace(
                CURRENT_COUNTS_TABLE, counts_df, layout, affected_partitions
            ),
            lambda: transaction.append(UNKEYED_VOTES_TABLE, null_key_df.distinct()),
        )
    return transaction


def upsert_vote_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the counts extracted before 19:00, then upsert the remaining rows."""
    votes_df = VOTES.read(spark, data_dir)
    is_before_cutoff = (F.col("hora_geracao") < "19:00:00").eqNullSafe(True)
    store = Store(spark, output_dir)
    merge_corrections(store, votes_df.filter(is_before_cutoff))
    current_df = merge_corrections(store, votes_df.filter(~is_before_cutoff)).read(
        CURRENT_COUNTS_TABLE
    )
    return current_df.withColumn(REPORTED_AT, F.col(REPORTED_AT).cast("string"))
