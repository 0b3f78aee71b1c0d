"""Forecast each party's federal deputy vote share per municipality from earlier elections."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import group_share, valid_votes
from ballotstar.functions.election import (
    for_offices,
    has_four_digit_year,
    in_first_round,
    next_term_year,
)
from ballotstar.model import MUNICIPALITY, TERM_YEARS, YEAR, Office
from ballotstar.operators.joins import join_on
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import VOTES

FEATURE_COLUMNS = ("previous_share", "local_gap", "national_gap")


def build_share_features(votes: DataFrame) -> DataFrame:
    """Build point-in-time features and the next election's share per municipality, party and year.

    ``local_gap`` is the party's running mean share in the municipality minus its current share.
    ``national_gap`` is its mean share across municipalities that year minus its current share.
    ``actual_share`` is null if the municipality has no votes four years later.
    """
    deputy_votes = votes.filter(
        for_offices(Office.FEDERAL_DEPUTY) & in_first_round() & has_four_digit_year()
    )
    share = F.col("previous_share")
    year_window = Window.partitionBy(MUNICIPALITY, "party").orderBy(
        F.col(YEAR).cast("int")
    )
    election_years = F.collect_set(YEAR).over(Window.partitionBy(MUNICIPALITY))
    next_share = F.coalesce(
        F.max(share).over(year_window.rangeBetween(TERM_YEARS, TERM_YEARS)),
        F.when(F.array_contains(election_years, next_term_year()), 0.0),
    )
    shares = checkpoint(
        valid_votes(deputy_votes, [MUNICIPALITY, "party", YEAR])
        .repartition(MUNICIPALITY)
        .withColumn("previous_share", group_share("votes", MUNICIPALITY, YEAR))
        .withColumn("local_gap", F.avg(share).over(year_window) - share)
        .withColumn("actual_share", next_share)
    )
    national_shares = shares.groupBy(YEAR, "party").agg(
        F.avg(share).alias("national_share")
    )
    shares = join_on(shares, national_shares, [YEAR, "party"])
    return shares.withColumn("national_gap", F.col("national_share") - share)


def forecast_shares(votes: DataFrame, year: int = 2014) -> DataFrame:
    """Predict shares for ``year`` from the previous election and return them with the actuals.

    A ridge regression is trained on all earlier pairs of consecutive elections to model mean
    reversion. The label is the change in share, so the forecast falls back to no change if the
    training set is empty or its labels are constant.
    """
    base_year = f"{year - TERM_YEARS:04d}"
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    features_df = assembler.transform(
        build_share_features(votes).filter(F.isnotnull("actual_share"))
    )
    change = F.col("actual_share") - F.col("previous_share")
    train_df = checkpoint(
        features_df.filter(F.col(YEAR) < base_year).select(
            "features", change.alias("label")
        )
    )
    test_df = features_df.filter(F.col(YEAR) == base_year)
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        test_df = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
    else:
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    predicted_share = F.least(F.col("previous_share") + F.col("prediction"), F.lit(1.0))
    return test_df.select(
        MUNICIPALITY,
        "party",
        "previous_share",
        "actual_share",
        F.greatest(predicted_share, F.lit(0.0)).alias("predicted_share"),
    )


def forecast_party_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 2014 party shares per municipality from the elections up to 2010."""
    return forecast_shares(VOTES.read(spark, data_dir))
