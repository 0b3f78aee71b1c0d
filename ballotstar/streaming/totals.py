"""Streaming vote totals per ballot number, per coalition and state, and per hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import (
    ballot_party,
    is_personal_ballot,
    is_valid_ballot,
    extraction_timestamp,
    vote_count,
)
from ballotstar.functions.numbers import sum_or_zero, sum_where
from ballotstar.model import (
    BALLOT_NUMBER,
    COALITION,
    VOTE_COUNT,
    PARTY,
    RACE_KEY,
    RACE_BALLOT_KEY,
    ROUND,
    SECTION,
    STATE,
    YEAR,
)
from ballotstar.operators.joins import join_on
from ballotstar.operators.relational import union_all
from ballotstar.plans.rollups import build_party_coalition_lookup
from ballotstar.sources.scratch import stage
from ballotstar.sources.store import Draft
from ballotstar.streaming.job import StreamJob, deduplicate_stream
from ballotstar.streaming.running import RunningTable


class VoteTotalsJob(StreamJob):
    """Aggregate a vote stream into row, unparseable-row and vote totals per race and ballot number.

    Spark keeps the aggregates in its state store, and the updated ones are upserted after each
    micro-batch.
    """

    output_mode = "update"
    table = RunningTable.of_latest("vote_totals", RACE_BALLOT_KEY)

    def prepare(self, votes: DataFrame) -> DataFrame:
        return (
            votes.select(*RACE_BALLOT_KEY, vote_count().alias(VOTE_COUNT))
            .groupBy(*RACE_BALLOT_KEY)
            .agg(
                F.count("*").alias("vote_rows"),
                F.count_if(F.isnull(VOTE_COUNT)).alias("unreadable_rows"),
                sum_or_zero(VOTE_COUNT).alias(VOTE_COUNT),
            )
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        self.table.add(draft, batch_df)

    def result(self) -> DataFrame:
        return self.table.read(self.store.current())


class HourlyProgressJob(StreamJob):
    """Aggregate a vote stream into row, section and vote totals per state and extraction hour.

    Distinct section counts are not additive across micro-batches, so sections are deduplicated per
    hour in Spark's state store and each batch adds only those not seen before.
    """

    output_mode = "update"
    key = (YEAR, ROUND, STATE, "hour_start")
    table = RunningTable.of_sums("hourly_progress", key)

    def prepare(self, votes: DataFrame) -> DataFrame:
        # Truncate as a string so the session time zone and daylight saving cannot affect the hour.
        hour_start = F.concat(
            F.substring(extraction_timestamp().cast("string"), 1, 13), F.lit(":00:00")
        )
        votes_with_hour = votes.withColumn("hour_start", hour_start)
        vote_rows = votes_with_hour.select(
            *self.key, F.lit(1).alias("vote_rows"), vote_count().alias("votes")
        )
        distinct_sections = deduplicate_stream(
            votes_with_hour.filter(all_not_null(*SECTION)).select(*self.key, *SECTION)
        )
        return union_all(
            [vote_rows, distinct_sections.select(*self.key, F.lit(1).alias("sections"))]
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        sum_exprs = [
            sum_or_zero(column).alias(column)
            for column in ("vote_rows", "sections", "votes")
        ]
        self.table.add(
            draft,
            batch_df.filter(all_not_null("hour_start"))
            .groupBy(*self.key)
            .agg(*sum_exprs),
        )

    def result(self) -> DataFrame:
        return self.table.read(self.store.current())


class CoalitionTotalsJob(StreamJob):
    """Sum valid votes per race, state and coalition from a vote stream and a static lookup table.

    Each micro-batch is pre-aggregated by party before joining the coalition lookup. Joining the
    stream directly would shuffle every row and skew all rows of a presidential party into one task.
    """

    key = (*RACE_KEY, STATE, COALITION)
    table = RunningTable.of_sums("coalition_totals", key)

    def __init__(self, spark: SparkSession, output_dir: str, coalitions: DataFrame):
        super().__init__(spark, output_dir)
        self.tickets = stage(build_party_coalition_lookup(coalitions))

    def prepare(self, votes: DataFrame) -> DataFrame:
        return votes.filter(all_not_null(*RACE_KEY) & is_valid_ballot()).select(
            *RACE_KEY,
            STATE,
            BALLOT_NUMBER,
            F.greatest(vote_count(), F.lit(0)).alias("votes")
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        party_totals = batch_df.groupBy(
            *RACE_KEY, STATE, ballot_party().alias(PARTY)
        ).agg(
            F.sum("votes").alias("votes"),
            sum_where(~is_personal_ballot(), "votes").alias("two_digit_votes"),
        )
        increments = join_on(
            party_totals.filter(F.col("votes") > 0), self.tickets, [*RACE_KEY, PARTY]
        )
        self.table.add(draft, increments.select(*self.key, "votes", "two_digit_votes"))

    def result(self) -> DataFrame:
        return self.table.read(self.store.current())
