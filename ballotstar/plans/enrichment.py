"""The three left joins that enrich votes and candidates with candidate and party ticket data.

The sources are joined as published: joins are null-safe, and duplicates on the right side fan out
the matching left row. Office is always part of the join key because ballot numbers are reused
across offices. For columns present on both sides, the left value is kept by default.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ballotstar.model import (
    BALLOT_NUMBER,
    BALLOT_NAME,
    CONTEST_KEY,
    VOTE_COUNT,
    DESCRIPTION_COLUMNS,
    PARTY,
    RACE_BALLOT_KEY,
    RACE_STATE,
    ROUND,
    ELECTORAL_UNIT,
    YEAR,
    Office,
    RegionalLevel,
)
from ballotstar.operators.joins import choose_left_join
from ballotstar.operators.relational import rename
from ballotstar.plans.scans import CAPITAL_STATE, Code, query_listings, query_votes
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES


def enrich_votes_with_candidates(
    votes_df: DataFrame,
    candidates_df: DataFrame,
    level: int = RegionalLevel.NATION,
    year: Code = None,
    office: Code = None,
    state: str | None = None,
) -> DataFrame:
    """Aggregate votes to ``level`` and join the candidate attributes.

    ``state`` filters only the votes, since presidential candidates have no state.
    """
    vote_totals_df = query_votes(votes_df, year, office, level, state)
    candidacies_df = query_listings(candidates_df, year, office)
    return _join_listings(vote_totals_df, candidacies_df, RACE_BALLOT_KEY)


def key_tickets_by_ballot(coalitions_df: DataFrame) -> DataFrame:
    """Rename the party number to the ballot number, since party-list votes use the party number."""
    return rename(coalitions_df, {PARTY: BALLOT_NUMBER})


def enrich_votes_with_coalitions(
    votes_df: DataFrame,
    coalitions_df: DataFrame,
    level: int = RegionalLevel.NATION,
    year: Code = None,
    office: Code = None,
    state: str | None = None,
) -> DataFrame:
    """Aggregate votes to ``level`` and join tickets whose party number equals the ballot number."""
    vote_totals_df = query_votes(votes_df, year, office, level, state)
    tickets_df = key_tickets_by_ballot(query_listings(coalitions_df, year, office))
    return _join_listings(vote_totals_df, tickets_df, RACE_BALLOT_KEY)


def enrich_candidates_with_coalitions(
    candidates_df: DataFrame,
    coalitions_df: DataFrame,
    year: Code = None,
    office: Code = None,
    prefer: Literal["left", "right"] = "left",
) -> DataFrame:
    """Join candidacies to their party's tickets in the same contest, regardless of round.

    With ``prefer="right"``, columns present on both sides take the ticket's values.
    """
    candidacies_df = query_listings(candidates_df, year, office)
    tickets_df = query_listings(coalitions_df, year, office)
    return _join_listings(candidacies_df, tickets_df, [*CONTEST_KEY, PARTY], prefer)


def _join_listings(
    df: DataFrame,
    listings_df: DataFrame,
    join_keys: Sequence[str],
    prefer: str = "left",
) -> DataFrame:
    left_join = choose_left_join(listings_df, join_keys)
    return left_join(df, listings_df, join_keys, nulls_match=True, prefer=prefer)


def join_votes_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes by municipality and zone, enriched with candidate attributes."""
    return enrich_votes_with_candidates(
        VOTES.read(spark, data_dir),
        CANDIDATES.read(spark, data_dir),
        RegionalLevel.MUNICIPALITY_ZONE,
    )


def presidential_votes_in_state(
    spark: SparkSession, data_dir: str, state: str = CAPITAL_STATE
) -> DataFrame:
    """Return a state's presidential votes for all years, with candidate names and parties."""
    enriched_df = enrich_votes_with_candidates(
        VOTES.read(spark, data_dir),
        CANDIDATES.read(spark, data_dir),
        office=Office.PRESIDENT,
        state=state,
    )
    return enriched_df.select(
        YEAR,
        ROUND,
        ELECTORAL_UNIT,
        BALLOT_NUMBER,
        *DESCRIPTION_COLUMNS,
        VOTE_COUNT,
        BALLOT_NAME,
        "sigla_partido",
        RACE_STATE
    )


def join_votes_coalitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes by zone, with the coalition of the party matching the ballot number."""
    return enrich_votes_with_coalitions(
        VOTES.read(spark, data_dir),
        COALITIONS.read(spark, data_dir),
        RegionalLevel.ZONE,
    )


def join_candidates_coalitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidacies, enriched with the coalition attributes of their party's ticket."""
    return enrich_candidates_with_coalitions(
        CANDIDATES.read(spark, data_dir), COALITIONS.read(spark, data_dir)
    )


def candidacies_as_ticketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidacies with the ticket's party and coalition names, or null if unmatched."""
    return enrich_candidates_with_coalitions(
        CANDIDATES.read(spark, data_dir),
        COALITIONS.read(spark, data_dir),
        prefer="right",
    )
