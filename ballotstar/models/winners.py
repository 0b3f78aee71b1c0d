"""Predict each deputy or councillor candidate's win probability from earlier elections."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import (
    for_offices,
    has_four_digit_year,
    is_elected,
    plausible_age,
    valid_voter_id,
    spending_cap,
)
from ballotstar.model import (
    BALLOT_NUMBER,
    CONTEST_KEY,
    OFFICE,
    PARTY,
    PROPORTIONAL_OFFICES,
    EDUCATION_LEVEL,
    SEX,
    YEAR,
)
from ballotstar.operators.joins import join_on
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import CANDIDATES

CANDIDACY_KEY = (*CONTEST_KEY, BALLOT_NUMBER)
CATEGORICAL_COLUMNS = (PARTY, EDUCATION_LEVEL, SEX, "cod_situacao_candidatura")


def _compute_history_features(candidates: DataFrame, cutoff_year: str) -> DataFrame:
    """Compute the prior win rate and most recent prior outcome per person and year.

    Outcomes from ``cutoff_year`` onward are ignored to prevent label leakage.
    """
    before_cutoff = F.col(YEAR) < cutoff_year
    outcomes = (
        candidates.groupBy(valid_voter_id().alias("person"), YEAR)
        .agg(F.max(F.when(before_cutoff, is_elected().cast("int"))).alias("won"))
        .filter(all_not_null("person"))
    )
    history_window = (
        Window.partitionBy("person")
        .orderBy(YEAR)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return outcomes.select(
        "person",
        YEAR,
        F.avg("won").over(history_window).alias("win_rate"),
        F.last("won", ignorenulls=True).over(history_window).alias("won_last"),
    )


def build_candidacy_features(candidates: DataFrame, cutoff_year: str) -> DataFrame:
    """Return one row per candidacy with its ``elected`` label and pre-election features."""
    candidates = candidates.filter(has_four_digit_year())
    candidacies = checkpoint(
        candidates.filter(
            for_offices(*PROPORTIONAL_OFFICES) & all_not_null(*CANDIDACY_KEY)
        )
        .groupBy(*CANDIDACY_KEY)
        .agg(
            F.bool_or(is_elected()).alias("elected"),
            F.max(valid_voter_id()).alias("person"),
            F.log(F.max(spending_cap())).alias("log_cap"),
            F.max(plausible_age()).alias("age"),
            *(F.max(column).alias(column) for column in CATEGORICAL_COLUMNS),
        )
    )
    contest_stats = candidacies.groupBy(*CONTEST_KEY).agg(
        F.count("*").alias("rivals"), F.avg("log_cap").alias("usual_log_cap")
    )
    enriched = join_on(candidacies, contest_stats, CONTEST_KEY)
    enriched = join_on(
        enriched, _compute_history_features(candidates, cutoff_year), ["person", YEAR]
    )
    # Spending caps grow over time, so only the cap relative to its contest generalizes across years.
    numeric_features = {
        "relative_cap": F.col("log_cap") - F.col("usual_log_cap"),
        "cap_unknown": F.isnull("log_cap").cast("int"),
        "log_rivals": F.log("rivals"),
        "relative_age": (F.col("age") - 45) / 10,
        "newcomer": F.isnull("win_rate").cast("int"),
    }
    input_columns = [
        OFFICE,
        *CATEGORICAL_COLUMNS,
        *numeric_features,
        "win_rate",
        "won_last",
    ]
    # Feature hashing needs no pass to index the categories, and handles null and unseen values.
    hasher = FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=1 << 12
    )
    return hasher.transform(enriched.withColumns(numeric_features)).select(
        *CANDIDACY_KEY, "elected", "features"
    )


def predict_win_probability(
    candidates: DataFrame, cutoff_year: str = "2014"
) -> DataFrame:
    """Predict the win ``probability`` of each candidacy from ``cutoff_year`` onward.

    A logistic regression is trained on all earlier candidacies. If the training set lacks either
    class, every candidacy gets the Laplace-smoothed base rate instead.
    """
    features_df = checkpoint(build_candidacy_features(candidates, cutoff_year))
    before_cutoff = F.col(YEAR) < cutoff_year
    train_df = features_df.filter(before_cutoff).select(
        "features", F.col("elected").cast("double").alias("label")
    )
    test_df = features_df.filter(~before_cutoff)
    num_examples, num_winners = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_winners < num_examples:
        test_df = (
            LogisticRegression(regParam=0.005, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((num_winners + 1) / (num_examples + 2))
    return test_df.select(*CANDIDACY_KEY, "elected", probability.alias("probability"))


def predict_elected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win probabilities and outcomes for deputy and councillor candidates from 2014 on."""
    return predict_win_probability(CANDIDATES.read(spark, data_dir))
