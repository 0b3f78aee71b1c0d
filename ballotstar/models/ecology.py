"""Ecological inference of voter behavior from variation across polling sections.

Both models depend on the section data only through sums of cross products of vote shares. Spark
aggregates these over all sections, then solves the small remaining problem in one task per year.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import sum_positive_votes, valid_votes
from ballotstar.functions.election import for_offices, in_first_round
from ballotstar.functions.text import matches
from ballotstar.model import BALLOT_NUMBER, ROUND, RUNOFF, SECTION, YEAR, Office
from ballotstar.models import solvers
from ballotstar.operators.matrices import (
    sum_cross_products,
    sparse_entry,
    l1_normalize,
    to_sparse_vectors,
)
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import VOTES


def _moments(sections: DataFrame) -> DataFrame:
    """Sum the cross products of ``shares`` per year.

    A constant feature of 1 is appended so the result also holds the share sums and section count.
    """
    vector = F.array_append(
        "shares", sparse_entry(F.lit(solvers.CONSTANT_FEATURE), F.lit(1))
    )
    return sum_cross_products(
        sections.withColumn("vector", vector), [YEAR], "vector", "vector"
    )


def estimate_vote_transfers(votes: DataFrame) -> DataFrame:
    """Estimate the vote transfer rate from each first-round option to each runoff option.

    Fits the sections' runoff shares to their first-round shares by least squares, with each
    first-round option's rates constrained to be non-negative and sum to 1.
    """
    vote_counts = sum_positive_votes(
        votes.where(for_offices(Office.PRESIDENT) & matches(BALLOT_NUMBER, "[0-9]+")),
        [YEAR, *SECTION, ROUND, BALLOT_NUMBER],
        first=in_first_round(),
        second=F.col(ROUND) == RUNOFF,
    )
    prefix = F.when(in_first_round(), solvers.SOURCE_PREFIX).otherwise(
        solvers.TARGET_PREFIX
    )
    vote_counts = vote_counts.withColumn("option", F.concat(prefix, BALLOT_NUMBER))
    sections = to_sparse_vectors(
        vote_counts, [YEAR], SECTION, "option", first="first", second="second"
    )
    sections = sections.where((F.size("first") > 0) & (F.size("second") > 0))
    shares = F.concat(l1_normalize("first"), l1_normalize("second"))
    moments = _moments(sections.withColumn("shares", shares))
    return moments.groupBy(YEAR).applyInPandas(
        solvers.transfer_rates,
        f"{YEAR} string, from_number string, to_number string, sections bigint, rate double",
    )


def compute_first_principal_component(votes: DataFrame) -> DataFrame:
    """Compute party loadings on the first principal component of section-level deputy shares."""
    deputy_votes = votes.where(for_offices(Office.FEDERAL_DEPUTY) & in_first_round())
    vote_counts = valid_votes(deputy_votes, [YEAR, *SECTION, "party"])
    sections = to_sparse_vectors(vote_counts, [YEAR], SECTION, "party", shares="votes")
    sections = checkpoint(
        sections.select(YEAR, F.sort_array(l1_normalize("shares")).alias("shares"))
    )
    loadings = _moments(sections).groupBy(YEAR)
    loadings = loadings.applyInPandas(
        solvers.first_component,
        f"{YEAR} string, party string, mean_share double, loading double, explained double",
    )
    # Rounding error can give identical sections a non-zero variance, so compare the shares directly.
    variance_flags = sections.groupBy(YEAR).agg(
        (F.min("shares") != F.max("shares")).alias("varies")
    )
    masked_columns = {
        name: F.when(F.col("varies"), F.col(name)) for name in ("loading", "explained")
    }
    return (
        loadings.join(variance_flags, YEAR).withColumns(masked_columns).drop("varies")
    )


def runoff_vote_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the votes and estimate presidential vote transfers from first round to runoff."""
    return estimate_vote_transfers(VOTES.read(spark, data_dir))


def party_position_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the votes and position parties on the first principal component of deputy shares."""
    return compute_first_principal_component(VOTES.read(spark, data_dir))
