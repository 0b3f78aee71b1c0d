"""Analysis of candidates' declared spending caps against their first-round votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import sum_positive_votes
from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import in_first_round, spending_cap
from ballotstar.functions.numbers import integer_divide
from ballotstar.model import BALLOT_NUMBER, CONTEST_KEY, OFFICE, ELECTORAL_UNIT, YEAR
from ballotstar.operators.joins import join_on
from ballotstar.operators.ordering import rank_in_groups
from ballotstar.sources.tables import CANDIDATES, VOTES


def _join_caps_and_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first-round candidates that have both a ``spending_cap`` and ``votes``."""
    candidate_key = [*CONTEST_KEY, BALLOT_NUMBER]
    caps = (
        candidates.filter(in_first_round())
        .groupBy(*candidate_key)
        .agg(F.max(spending_cap()).alias("spending_cap"))
        .filter(all_not_null("spending_cap"))
    )
    return caps.join(
        sum_positive_votes(votes.filter(in_first_round()), candidate_key), candidate_key
    )


def compute_cost_per_vote(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate's spending cap per vote and its percentile within year and office.

    Costs are ranked in whole cents using integer arithmetic, and ties share their highest
    percentile. The ranking is distributed because the data can be heavily skewed toward one office.
    """
    group_key = [YEAR, OFFICE]
    cap = F.col("spending_cap")
    costs = _join_caps_and_votes(votes, candidates).withColumns(
        {
            "cap_per_vote": cap.cast("double") / F.col("votes"),
            "cents": integer_divide((cap * 100).cast("bigint"), F.col("votes")),
        }
    )
    ranked = rank_in_groups(costs, group_key, ["cents", ELECTORAL_UNIT, BALLOT_NUMBER])
    percentiles = ranked.groupBy(*group_key, "cents").agg(
        F.max(F.col("position") / F.col("group_size")).alias("cost_percentile")
    )
    return join_on(
        ranked.select(*costs.columns), percentiles, [*group_key, "cents"]
    ).drop("cents")


def fit_spending_regression(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fit OLS of log votes on log spending cap per year and office; null for degenerate groups."""
    y, x = F.log("votes"), F.log("spending_cap")
    can_fit = (
        (F.count("*") >= 3)
        & (F.min("spending_cap") < F.max("spending_cap"))
        & (F.min("votes") < F.max("votes"))
    )
    return (
        _join_caps_and_votes(votes, candidates)
        .groupBy(YEAR, OFFICE)
        .agg(
            F.count("*").alias("candidates"),
            F.when(can_fit, F.regr_slope(y, x)).alias("slope"),
            F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
            F.when(can_fit, F.regr_r2(y, x)).alias("r_squared"),
        )
    )


def spending_cap_per_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's spending cap per vote, ranked within year and office."""
    return compute_cost_per_vote(
        VOTES.read(spark, data_dir), CANDIDATES.read(spark, data_dir)
    )


def spending_vote_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-log regression of votes on spending cap for each year and office."""
    return fit_spending_regression(
        VOTES.read(spark, data_dir), CANDIDATES.read(spark, data_dir)
    )
