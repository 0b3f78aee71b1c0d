"""Streaming ingestion of vote rows, raw responses and people into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ballotstar.model import BALLOT_NUMBER, VOTE_COUNT, SECTION
from ballotstar.operators.dimensions import extract_members, assign_surrogate_keys
from ballotstar.operators.relational import drop_null_keys, columns_except
from ballotstar.plans.candidacy_star import PEOPLE
from ballotstar.plans.extracts import (
    YEAR_OFFICE_LAYOUT,
    VOTE_FEED,
    Feed,
    upsert_responses,
)
from ballotstar.plans.people import PEOPLE_WITH_NULLABLE_NAMES, with_padded_voter_id
from ballotstar.sources.store import Draft
from ballotstar.streaming.job import StreamJob, deduplicate_stream


class VoteDeduplicationJob(StreamJob):
    """Deduplicates vote rows and appends them to a table partitioned by year and office.

    Previously seen rows are tracked in the state store, so a batch looks up only its own keys and
    never scans the table. The state has one entry per section report in a race, holding its ballot
    numbers and vote counts.
    """

    output_mode = "update"
    table = "votes"

    def prepare(self, votes_df: DataFrame) -> DataFrame:
        report_key = [
            *SECTION,
            *columns_except(votes_df, [*SECTION, BALLOT_NUMBER, VOTE_COUNT]),
        ]
        return deduplicate_stream(votes_df, shared=report_key)

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        draft.append(self.table, batch_df, YEAR_OFFICE_LAYOUT)

    def result(self) -> DataFrame:
        return self.store.read(self.table)


class ExtractIngestionJob(StreamJob):
    """Upserts the records of each request's latest usable response from a stream of responses."""

    def __init__(self, spark: SparkSession, output_dir: str, feed: Feed = VOTE_FEED):
        super().__init__(spark, output_dir)
        self.feed = feed

    def prepare(self, extracts_df: DataFrame) -> DataFrame:
        return self.feed.responses(extracts_df)

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        upsert_responses(draft, self.feed, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(self.feed.table)


class PersonDimensionJob(StreamJob):
    """Maintains the consolidated person dimension and its surrogate keys from a candidate stream.

    A person's full name and ballot name can arrive in different batches, so names are accumulated
    in a separate table and the dimension is rebuilt from the people for whom both are known.
    """

    names_table = "known_names"

    def start_from(self, people_df: DataFrame) -> None:
        """Seed the job with the people from an earlier load, unless it is already initialized."""
        if self.names_table not in self.store.current():
            with self.store.commit() as draft:
                self.apply(draft, people_df.select(*PEOPLE.columns))

    def prepare(self, candidates_df: DataFrame) -> DataFrame:
        return with_padded_voter_id(candidates_df).select(*PEOPLE.columns)

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        if self.names_table in draft:
            batch_df = batch_df.unionByName(draft.read(self.names_table))
        draft.replace(
            self.names_table, extract_members(batch_df, PEOPLE_WITH_NULLABLE_NAMES)
        )
        complete_df = drop_null_keys(draft.read(self.names_table), PEOPLE.columns)
        draft.replace(PEOPLE.name, assign_surrogate_keys(complete_df, PEOPLE))

    def result(self) -> DataFrame:
        return self.store.read(PEOPLE.name)
