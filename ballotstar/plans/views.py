"""Views that each apply one preprocessing step to a source, to inspect its effect on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.election import padded_voter_id, vote_count
from ballotstar.model import (
    BALLOT_NAME,
    VOTE_COUNT,
    FIRST_ROUND,
    FULL_NAME,
    RACE_BALLOT_KEY,
    ROUND,
    SECTION,
    VOTER_ID,
    YEAR,
)
from ballotstar.operators.portions import Portions
from ballotstar.operators.relational import drop_null_keys, sum_by_other_columns
from ballotstar.plans.enrichment import key_tickets_by_ballot
from ballotstar.plans.scans import (
    CAPITAL_STATE,
    filter_regular_elections,
    query_listings,
    query_votes,
    drop_extraction_timestamp,
)
from ballotstar.plans.totals import REQUIRED_ATTRIBUTES
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES


def ballot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's race, ballot number, ballot name and party, without personal data."""
    columns = [*RACE_BALLOT_KEY, BALLOT_NAME, "sigla_partido"]
    return query_listings(CANDIDATES.read(spark, data_dir), columns=columns)


def accepted_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-round candidacies with an accepted registration, across all years."""
    filters = {ROUND: FIRST_ROUND, "des_situacao_candidatura": "DEFERIDO"}
    return query_listings(CANDIDATES.read(spark, data_dir), filters=filters)


def votes_cast_in_state(
    spark: SparkSession, data_dir: str, state: str = CAPITAL_STATE
) -> DataFrame:
    """Return one state's vote totals per race and ballot number."""
    return query_votes(VOTES.read(spark, data_dir), state=state)


def regular_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidacies in regular elections, excluding by-elections and running mates."""
    return drop_extraction_timestamp(
        filter_regular_elections(CANDIDATES.read(spark, data_dir))
    )


def complete_candidacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidacies with no nulls in the attributes required by the star schema."""
    return drop_extraction_timestamp(
        drop_null_keys(CANDIDATES.read(spark, data_dir), REQUIRED_ATTRIBUTES)
    )


def unstamped_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party tickets without the extraction timestamp columns."""
    return drop_extraction_timestamp(COALITIONS.read(spark, data_dir))


def party_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party tickets keyed by the party's ballot number."""
    return key_tickets_by_ballot(COALITIONS.read(spark, data_dir))


def padded_voter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and zero-padded voter id of each candidacy."""
    return CANDIDATES.read(spark, data_dir).select(
        *RACE_BALLOT_KEY,
        FULL_NAME,
        F.col(VOTER_ID).alias("written_voter_id"),
        padded_voter_id().alias(VOTER_ID),
    )


def parsed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed count of each vote row; invalid counts parse to null."""
    return VOTES.read(spark, data_dir).select(
        *RACE_BALLOT_KEY,
        *SECTION,
        F.col(VOTE_COUNT).alias("written_count"),
        vote_count().alias(VOTE_COUNT),
    )


def merged_vote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the vote rows that differ only in count and extraction timestamp."""
    votes = drop_extraction_timestamp(VOTES.read(spark, data_dir))
    return Portions.of(votes, [YEAR, *SECTION]).reduce(
        votes.withColumn(VOTE_COUNT, vote_count()),
        lambda df: sum_by_other_columns(df, VOTE_COUNT),
    )
