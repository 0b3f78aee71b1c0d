"""Demographics of candidates and winners by sex and education level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.analytics.results import with_votes
from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import for_offices, is_elected, plausible_age
from ballotstar.functions.numbers import sum_where
from ballotstar.model import (
    BALLOT_NUMBER,
    CONTEST_KEY,
    FEMALE,
    OFFICE,
    PARTY,
    PROPORTIONAL_OFFICES,
    RACE_KEY,
    RACE_BALLOT_KEY,
    EDUCATION_LEVEL,
    SEX,
    TAXPAYER_ID,
    YEAR,
)
from ballotstar.sources.tables import CANDIDATES, VOTES


def build_demographics_cube(candidates: DataFrame) -> DataFrame:
    """Build a cube of candidacies, winners and mean age by year, office, sex and education level.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up column and year as the highest bit.
    It distinguishes subtotals from actual nulls. Rows are pre-aggregated before the cube is applied.
    """
    dimensions = [YEAR, OFFICE, SEX, EDUCATION_LEVEL]
    base_aggregates = (
        candidates.groupBy(TAXPAYER_ID, *CONTEST_KEY, BALLOT_NUMBER)
        .agg(
            F.max(SEX).alias(SEX),
            F.max(EDUCATION_LEVEL).alias(EDUCATION_LEVEL),
            F.bool_or(is_elected()).alias("won"),
            F.max(plausible_age()).alias("age"),
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("candidacies"),
            F.count_if("won").alias("elected"),
            F.sum("age").alias("age_sum"),
            F.count("age").alias("ages"),
        )
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("candidacies").alias("candidacies"),
            F.sum("elected").alias("elected"),
            F.try_divide(F.sum("age_sum"), F.sum("ages")).alias("mean_age"),
        )
        .select("rolled_up", *dimensions, "candidacies", "elected", "mean_age")
    )


def compute_female_share_by_party(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute women's share of candidates and votes per party in each proportional race."""
    is_proportional = for_offices(*PROPORTIONAL_OFFICES)
    race_candidates = (
        candidates.filter(is_proportional & all_not_null(*RACE_BALLOT_KEY, PARTY))
        .groupBy(*RACE_BALLOT_KEY)
        .agg(F.max(PARTY).alias(PARTY), F.bool_or(F.col(SEX) == FEMALE).alias("woman"))
    )
    return (
        with_votes(race_candidates, votes.filter(is_proportional))
        .groupBy(*RACE_KEY, PARTY)
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("woman").alias("women"),
            F.sum("votes").alias("votes"),
            sum_where(F.col("woman"), "votes").alias("women_votes"),
        )
        .withColumn("women_share", F.col("women") / F.col("candidates"))
        .withColumn("women_vote_share", F.try_divide("women_votes", "votes"))
    )


def candidate_demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of candidacies and winners by year, office, sex and education level."""
    return build_demographics_cube(CANDIDATES.read(spark, data_dir))


def women_on_party_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return women's share of each party's candidates and votes."""
    return compute_female_share_by_party(
        VOTES.read(spark, data_dir), CANDIDATES.read(spark, data_dir)
    )
