"""Vote totals per candidacy: the denormalized source table for the election star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.election import padded_voter_id
from ballotstar.model import (
    CANDIDATE_COLUMNS,
    VOTE_COUNT,
    DESCRIPTION_COLUMNS,
    RACE_BALLOT_KEY,
    TOTAL_VOTES,
    VOTER_ID,
    RegionalLevel,
)
from ballotstar.operators.joins import join_on, choose_left_join
from ballotstar.operators.relational import drop_null_keys
from ballotstar.plans.rollups import aggregate_votes_to_level
from ballotstar.sources.tables import CANDIDATES, VOTES

# Columns taken from the candidates table; the two description columns come from the votes table.
BASE_ATTRIBUTES = tuple(
    column for column in CANDIDATE_COLUMNS if column not in DESCRIPTION_COLUMNS
)
# A null in any of these drops the candidacy. A null voter id only leaves it unlinked to a person.
REQUIRED_ATTRIBUTES = tuple(column for column in BASE_ATTRIBUTES if column != VOTER_ID)


def compute_candidacy_totals(
    votes: DataFrame, candidates: DataFrame, keep_nulls: bool = False
) -> DataFrame:
    """Return ``total_votacao`` for each distinct combination of the 43 candidate attributes.

    Each candidate row is credited with all votes for its ballot number, so a duplicated row
    doubles the total. By default, unmatched votes and candidacies with a null required attribute
    are dropped; with ``keep_nulls`` both are retained and the join is null-safe.

    Both sides are pre-aggregated: votes are summed per ballot number, and duplicate candidate rows
    are collapsed to one row with a count. This keeps the join small and avoids aggregating again.
    """
    vote_totals = aggregate_votes_to_level(votes, RegionalLevel.NATION)
    candidate_counts = (
        candidates.withColumn(VOTER_ID, padded_voter_id())
        .groupBy(*BASE_ATTRIBUTES)
        .agg(F.count("*").alias("listings"))
    )
    if keep_nulls:
        left_join = choose_left_join(candidates, RACE_BALLOT_KEY)
        joined = left_join(
            vote_totals, candidate_counts, RACE_BALLOT_KEY, nulls_match=True
        )
    else:
        vote_totals = drop_null_keys(vote_totals, RegionalLevel.NATION.group_columns)
        joined = join_on(
            vote_totals,
            drop_null_keys(candidate_counts, REQUIRED_ATTRIBUTES),
            RACE_BALLOT_KEY,
            "inner",
        )
    total = F.col(VOTE_COUNT) * F.coalesce("listings", F.lit(1))
    return joined.select(*CANDIDATE_COLUMNS, total.alias(TOTAL_VOTES))


def candidate_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote totals per candidacy and round, with all candidate attributes."""
    return compute_candidacy_totals(
        VOTES.read(spark, data_dir), CANDIDATES.read(spark, data_dir)
    )
