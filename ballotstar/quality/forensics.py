"""Statistical anomaly detection that flags vote counts for audit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import group_total, valid_votes
from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import for_offices, vote_count
from ballotstar.model import (
    BALLOT_NUMBER,
    MAJORITY_OFFICES,
    MUNICIPALITY,
    OFFICE,
    RACE_KEY,
    ROUND,
    SECTION,
    STATE,
    YEAR,
)
from ballotstar.operators.joins import join_on
from ballotstar.operators.ordering import exact_median
from ballotstar.operators.portions import Portions
from ballotstar.operators.relational import group_by_hashed_key
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import VOTES

# Scale factor and conventional threshold for the Iglewicz-Hoaglin modified z-score.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_SECTIONS = 5
MIN_MAD = 0.000001

# Last digits are only expected to be uniform when the counts and the sample are large enough.
MIN_COUNT = 20
MIN_OBSERVATIONS = 50
# The 99th percentile of the chi-square distribution with nine degrees of freedom.
CHI_SQUARE_CRITICAL_VALUE = 21.666

_RACE_MUNICIPALITY_KEY = (*RACE_KEY, MUNICIPALITY)
_PEER_GROUP_KEY = (*_RACE_MUNICIPALITY_KEY, BALLOT_NUMBER)


def find_outlier_sections(votes: DataFrame, large_town: int = 2_000) -> DataFrame:
    """Return sections where a ballot number's vote share is far from its municipality median.

    Distance is measured in median absolute deviations (MAD), and both medians are exact.
    Municipalities with up to ``large_town`` sections use a window within a single task. Larger ones
    use a distributed sort to avoid skew, since one city can hold a large fraction of all sections.
    """
    sections = checkpoint(_aggregate_section_results(votes))
    ballot_numbers = checkpoint(_find_frequent_ballot_numbers(sections))
    is_large = F.col("sections") > large_town
    share_stats = _compute_mad_windowed(
        _compute_vote_shares(sections, ballot_numbers.filter(~is_large))
    )
    if not ballot_numbers.filter(is_large).isEmpty():
        large_town_stats = _compute_mad_distributed(
            _compute_vote_shares(sections, ballot_numbers.filter(is_large))
        )
        share_stats = share_stats.unionByName(large_town_stats)
    return (
        share_stats.filter(F.col("mad") >= MIN_MAD)
        .withColumn("score", F.try_divide(MAD_SCALE * _deviation_from_median(), "mad"))
        .filter(F.abs("score") > OUTLIER_THRESHOLD)
    )


def _aggregate_section_results(votes: DataFrame) -> DataFrame:
    section_votes = valid_votes(
        votes.filter(for_offices(*MAJORITY_OFFICES)),
        [*RACE_KEY, *SECTION, BALLOT_NUMBER],
    )
    return group_by_hashed_key(section_votes, [*RACE_KEY, *SECTION]).agg(
        F.sum("votes").alias("total"),
        F.map_from_entries(F.collect_list(F.struct(BALLOT_NUMBER, "votes"))).alias(
            "results"
        ),
    )


def _find_frequent_ballot_numbers(sections: DataFrame) -> DataFrame:
    """Return ballot numbers with votes in at least half of a municipality's ``sections``.

    All others have a median and MAD of 0, so they yield no outliers. Excluding them ensures that
    zero-filling the missing shares at most doubles the row count.
    """
    return (
        sections.select(
            *_RACE_MUNICIPALITY_KEY,
            F.posexplode(F.map_keys("results")).alias("index", BALLOT_NUMBER),
        )
        .groupBy(*_PEER_GROUP_KEY)
        .agg(
            F.count("*").alias("present_in"),
            F.count_if(F.col("index") == 0).alias("first_in"),
        )
        .withColumn("sections", group_total("first_in", *_RACE_MUNICIPALITY_KEY))
        .filter(F.col("sections").between(MIN_SECTIONS, 2 * F.col("present_in")))
        .select(*_PEER_GROUP_KEY, "sections")
    )


def _compute_vote_shares(sections: DataFrame, ballot_numbers: DataFrame) -> DataFrame:
    share = F.zeroifnull(F.col("results")[F.col(BALLOT_NUMBER)]) / F.col("total")
    joined = join_on(sections, ballot_numbers, _RACE_MUNICIPALITY_KEY, "inner")
    return joined.select(*RACE_KEY, *SECTION, BALLOT_NUMBER, share.alias("share"))


def _deviation_from_median() -> Column:
    return F.col("share") - F.col("median_share")


def _compute_mad_windowed(shares: DataFrame) -> DataFrame:
    peer_window = Window.partitionBy(MUNICIPALITY, BALLOT_NUMBER, *RACE_KEY)
    with_median = shares.withColumn("median_share", F.median("share").over(peer_window))
    return with_median.withColumn(
        "mad", F.median(F.abs(_deviation_from_median())).over(peer_window)
    )


def _compute_mad_distributed(shares: DataFrame) -> DataFrame:
    medians = exact_median(shares, _PEER_GROUP_KEY, "share", "median_share")
    with_median = checkpoint(join_on(shares, medians, _PEER_GROUP_KEY))
    deviations = with_median.withColumn("distance", F.abs(_deviation_from_median()))
    return join_on(
        with_median,
        exact_median(deviations, _PEER_GROUP_KEY, "distance", "mad"),
        _PEER_GROUP_KEY,
    )


def check_last_digit_uniformity(votes: DataFrame) -> DataFrame:
    """Run a chi-square uniformity test on the last digits of vote counts, per election and state.

    Fabricated counts tend to favour certain digits. Duplicate rows count as one observation.
    """
    group_keys = [YEAR, ROUND, OFFICE, STATE]
    eligible_votes = votes.filter(
        all_not_null(*group_keys) & (vote_count() >= MIN_COUNT)
    )
    frequencies = (
        Portions.of(eligible_votes, [YEAR, *SECTION])
        .reduce(eligible_votes, lambda df: df.distinct())
        .groupBy(*group_keys, (vote_count() % 10).cast("int").alias("digit"))
        .agg(F.count("*").alias("seen"))
    )
    # With n observations, sum((seen - n/10)^2 / (n/10)) over the ten digits simplifies to
    # (10 * sum(seen^2) - n^2) / n.
    digit_count = F.col("seen").cast("decimal(15,0)")
    observations = F.col("observations")
    numerator = (
        10 * F.col("squares") - observations.cast("decimal(15,0)") * observations
    )
    return (
        frequencies.groupBy(*group_keys)
        .agg(
            F.sum("seen").alias("observations"),
            F.sum(digit_count * digit_count).alias("squares"),
            F.min(F.struct(-F.col("seen"), "digit"))["digit"].alias("top_digit"),
        )
        .withColumn("chi_square", numerator.cast("double") / observations)
        .select(*group_keys, observations, "chi_square", "top_digit")
        .withColumn(
            "suspicious",
            (observations >= MIN_OBSERVATIONS)
            & (F.col("chi_square") > CHI_SQUARE_CRITICAL_VALUE),
        )
    )


def section_share_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections where a candidate's vote share is an outlier within the municipality."""
    return find_outlier_sections(VOTES.read(spark, data_dir))


def last_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the section vote counts of each election and state for non-uniform last digits."""
    return check_last_digit_uniformity(VOTES.read(spark, data_dir))
