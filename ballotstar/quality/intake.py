"""Ingestion checks: calendar coverage, column type inference and vote row validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import in_slices, extraction_timestamp, vote_count
from ballotstar.functions.numbers import sum_or_zero
from ballotstar.functions.text import matches
from ballotstar.model import (
    BALLOT_NUMBER,
    VOTE_COUNT,
    OFFICE,
    RACE_KEY,
    SECTION,
    TIMESTAMP_COLUMNS,
    YEAR,
    list_election_slices,
)
from ballotstar.operators.concurrency import map_concurrently, run_concurrently
from ballotstar.operators.profiling import (
    convert_numeric_columns,
    profile_numeric_columns,
    infer_numeric_types,
)
from ballotstar.operators.relational import union_all
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.store import Snapshot, Store
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES

VALID_VOTES_TABLE = "sound_votes"
QUARANTINED_VOTES_TABLE = "quarantined_votes"

_SOURCES = (VOTES, CANDIDATES, COALITIONS)


def check_calendar_coverage(
    votes: DataFrame, candidates: DataFrame, coalitions: DataFrame
) -> DataFrame:
    """Count each source's rows per year and office and check them against the election calendar."""
    sources = {
        "vote_rows": votes,
        "candidate_rows": candidates,
        "coalition_rows": coalitions,
    }
    row_counts = [
        df.groupBy(YEAR, OFFICE).agg(F.count("*").alias(name))
        for name, df in sources.items()
    ]
    slices = F.array(
        *(
            F.struct(*map(F.lit, election_slice))
            for election_slice in list_election_slices()
        )
    )
    expected = votes.sparkSession.tvf.inline(slices).toDF(YEAR, OFFICE)
    status = (
        F.when(~in_slices(list_election_slices()), "off_calendar")
        .when(F.least(*sources) > 0, "complete")
        .when(F.greatest(*sources) == 0, "missing")
        .otherwise("partial")
    )
    return (
        union_all([*row_counts, expected])
        .groupBy(YEAR, OFFICE)
        .agg(*(sum_or_zero(name).alias(name) for name in sources))
        .withColumn("status", status)
    )


def store_typed_tables(store: Store, tables: dict[str, DataFrame]) -> DataFrame:
    """Cast each table's numeric-only columns, store the tables, and return the column profile."""
    with store.commit() as draft:

        def cast_and_store(name: str) -> DataFrame:
            profile = checkpoint(profile_numeric_columns(tables[name]))
            draft.replace(
                name,
                convert_numeric_columns(tables[name], infer_numeric_types(profile)),
            )
            return profile.select(F.lit(name).alias("table_name"), "*")

        return union_all(map_concurrently(store.spark, cast_and_store, tables))


def _vote_error(count: Column) -> Column:
    """Return the error code of the first check that a vote row fails, or null if it is valid."""
    return (
        F.when(~all_not_null(*RACE_KEY, BALLOT_NUMBER, *SECTION), "null_key")
        .when(~matches(BALLOT_NUMBER, "[0-9]{2,5}"), "bad_ballot")
        .when(count.isNull(), "bad_count")
        .when(count < 0, "negative_count")
        .when(extraction_timestamp().isNull(), "bad_stamp")
    )


def validate_and_store_votes(store: Store, votes: DataFrame) -> Snapshot:
    """Store valid vote rows with numeric counts, and quarantine the rest as is with a ``reason``.

    Each row is written to exactly one of the two tables, which are replaced in a single commit.
    """
    checked_votes = votes.withColumn("reason", _vote_error(vote_count()))
    valid_votes = (
        checked_votes.filter(F.isnull("reason"))
        .drop("reason")
        .withColumn(VOTE_COUNT, vote_count())
    )
    with store.commit() as draft:
        run_concurrently(
            store.spark,
            lambda: draft.replace(VALID_VOTES_TABLE, valid_votes),
            lambda: draft.replace(
                QUARANTINED_VOTES_TABLE, checked_votes.filter(F.isnotnull("reason"))
            ),
        )
    return draft


def election_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage per year and office: complete, partial, missing or off-calendar."""
    return check_calendar_coverage(*(table.read(spark, data_dir) for table in _SOURCES))


def cast_numeric_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the three sources' numeric-only columns, store the tables, and profile every column."""
    tables = {table.name: table.read(spark, data_dir) for table in _SOURCES}
    profile = store_typed_tables(Store(spark, output_dir), tables)
    profile = profile.withColumn("numeric_type", F.isnotnull("numeric_type"))
    return profile.withColumnRenamed("numeric_type", "converted")


def quarantine_bad_votes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split vote rows into valid and quarantined tables, store both, and return the latter."""
    snapshot = validate_and_store_votes(
        Store(spark, output_dir), VOTES.read(spark, data_dir)
    )
    return snapshot.read(QUARANTINED_VOTES_TABLE).select(
        *RACE_KEY, *SECTION, BALLOT_NUMBER, VOTE_COUNT, *TIMESTAMP_COLUMNS, "reason"
    )
