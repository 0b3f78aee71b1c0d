"""Stream-stream join of votes and candidate registrations, independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.election import vote_count
from ballotstar.functions.numbers import sum_or_zero
from ballotstar.model import VOTE_COUNT, RACE_BALLOT_KEY, STATE, TAXPAYER_ID
from ballotstar.operators.concurrency import run_concurrently
from ballotstar.operators.joins import join_on
from ballotstar.operators.relational import union_all
from ballotstar.plans.corrections import YEAR_LAYOUT
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.store import Draft
from ballotstar.streaming.job import StreamJob
from ballotstar.streaming.running import RunningTable

MATCH_KEY = (*RACE_BALLOT_KEY, STATE, TAXPAYER_ID)


class VoteCandidateJoinJob(StreamJob):
    """Count each matching (vote row, candidate listing) pair exactly once and sum its votes.

    Spark's native stream-stream join would keep every row in state indefinitely, skew all rows of
    a presidential candidate into one partition, and emit every pair. This job instead stores only
    aggregates for each side and multiplies them. Each micro-batch adds its new votes joined with
    all listings so far, plus the previous votes joined with its new listings.
    """

    votes = RunningTable.of_sums("votes_seen", (*RACE_BALLOT_KEY, STATE), YEAR_LAYOUT)
    listings = RunningTable.of_sums(
        "listings_seen", (*RACE_BALLOT_KEY, TAXPAYER_ID), YEAR_LAYOUT
    )
    matches = RunningTable.of_sums("matches", MATCH_KEY)

    def prepare(self, votes: DataFrame, candidates: DataFrame) -> DataFrame:
        votes_df = votes.select(*RACE_BALLOT_KEY, STATE, vote_count().alias(VOTE_COUNT))
        listings_df = candidates.select(*RACE_BALLOT_KEY, TAXPAYER_ID)
        return union_all(
            [
                votes_df.withColumn("is_vote", F.lit(True)),
                listings_df.withColumn("is_vote", F.lit(False)),
            ]
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        totals = batch_df.groupBy(*MATCH_KEY, "is_vote")
        totals = checkpoint(
            totals.agg(
                F.count("*").alias("rows"), sum_or_zero(VOTE_COUNT).alias(VOTE_COUNT)
            )
        )
        new_votes = totals.filter("is_vote").select(
            *RACE_BALLOT_KEY, STATE, "rows", VOTE_COUNT
        )
        new_listings = totals.filter(~F.col("is_vote")).select(
            *RACE_BALLOT_KEY, TAXPAYER_ID, F.col("rows").alias("listings")
        )
        if self.matches.name in draft:
            year_partitions = YEAR_LAYOUT.partitions_of(totals)
            all_listings = new_listings.unionByName(
                self.listings.changes(draft, year_partitions)
            )
            new_matches = _count_matched_pairs(new_votes, all_listings)
            new_matches = new_matches.unionByName(
                _count_matched_pairs(
                    self.votes.changes(draft, year_partitions), new_listings
                )
            )
        else:
            new_matches = _count_matched_pairs(new_votes, new_listings)
        run_concurrently(
            self.spark,
            lambda: self.matches.add(draft, new_matches),
            lambda: self.votes.add(draft, new_votes),
            lambda: self.listings.add(draft, new_listings),
        )

    def result(self) -> DataFrame:
        return self.matches.read(self.store.current())


def _count_matched_pairs(votes: DataFrame, listings: DataFrame) -> DataFrame:
    return join_on(votes, listings, RACE_BALLOT_KEY, "inner", nulls_match=True).select(
        *MATCH_KEY,
        (F.col("rows") * F.col("listings")).alias("pairs"),
        (F.col(VOTE_COUNT) * F.col("listings")).alias("votes"),
    )
