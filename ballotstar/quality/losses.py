"""Reconciliation of votes dropped or double-counted between raw rows and candidacy totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import is_blank_or_void
from ballotstar.functions.numbers import sum_or_zero, sum_where
from ballotstar.functions.text import matches, row_digest
from ballotstar.model import (
    BALLOT_NUMBER,
    CANDIDATE_COLUMNS,
    VOTE_COUNT,
    DESCRIPTION_COLUMNS,
    OFFICE,
    RACE_KEY,
    RACE_BALLOT_KEY,
    TAXPAYER_ID,
)
from ballotstar.operators.joins import join_on
from ballotstar.plans.rollups import sum_votes
from ballotstar.plans.totals import REQUIRED_ATTRIBUTES
from ballotstar.sources.tables import CANDIDATES, VOTES


def report_losses_by_attribute(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count candidate rows with nulls, and the votes affected, per office and required attribute.

    ``sole_rows`` counts rows that are missing only that attribute and would otherwise be kept.
    """
    null_columns = F.array(
        *(F.when(F.isnull(column), column) for column in REQUIRED_ATTRIBUTES)
    )
    null_counts = (
        candidates.filter(~all_not_null(*REQUIRED_ATTRIBUTES))
        .select(*RACE_BALLOT_KEY, F.array_compact(null_columns).alias("lacking"))
        .withColumn("column_name", F.explode("lacking"))
        .groupBy(*RACE_BALLOT_KEY, "column_name")
        .agg(
            F.count("*").alias("null_rows"),
            F.count_if(F.size("lacking") == 1).alias("sole_rows"),
        )
    )
    return (
        null_counts.join(
            sum_votes(votes, RACE_BALLOT_KEY), list(RACE_BALLOT_KEY), "left"
        )
        .groupBy(OFFICE, "column_name")
        .agg(
            F.sum("null_rows").alias("null_rows"),
            F.sum("sole_rows").alias("sole_rows"),
            sum_or_zero(VOTE_COUNT).alias("votes"),
        )
    )


def reconcile_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Break down each race's votes by category, plus the overcount from duplicate candidate rows.

    ``kept`` plus ``doubled`` equals the sum of the race's candidacy totals.
    """
    listing_counts = candidates.groupBy(*RACE_BALLOT_KEY).agg(
        F.count_if(all_not_null(*REQUIRED_ATTRIBUTES)).alias("complete_listings")
    )
    flagged_votes = votes.withColumn("described", all_not_null(*DESCRIPTION_COLUMNS))
    ballot_totals = join_on(
        sum_votes(flagged_votes, [*RACE_BALLOT_KEY, "described"]),
        listing_counts,
        RACE_BALLOT_KEY,
    )
    complete_listings = F.col("complete_listings")
    category_rules = {
        "kept": F.col("described") & (complete_listings > 0),
        "incomplete": complete_listings.isNotNull(),
        "blank_void": is_blank_or_void(),
        "party_label": matches(BALLOT_NUMBER, "[0-9]{2}"),
        "unmatched": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, name) for name, condition in category_rules.items())
    )
    category = F.col("fate")
    return (
        ballot_totals.withColumn("fate", first_match)
        .groupBy(*RACE_KEY)
        .agg(
            F.sum(VOTE_COUNT).alias("total"),
            *(
                sum_where(category == name, VOTE_COUNT).alias(name)
                for name in category_rules
            ),
            sum_or_zero(
                F.when(category == "kept", F.col(VOTE_COUNT) * (complete_listings - 1))
            ).alias("doubled"),
        )
    )


def find_duplicate_listings(candidates: DataFrame) -> DataFrame:
    """Return ballot numbers duplicated within a race, classified as shared, revised or repeated."""
    versions = candidates.groupBy(
        *RACE_BALLOT_KEY,
        F.ltrim(TAXPAYER_ID, F.lit("0")).alias("taxpayer"),
        row_digest(CANDIDATE_COLUMNS).alias("version"),
    ).count()
    duplicate_kind = (
        F.when(F.col("people") > 1, "shared")
        .when(F.col("versions") > 1, "revised")
        .otherwise("repeated")
    )
    return (
        versions.groupBy(*RACE_BALLOT_KEY)
        .agg(
            F.sum("count").alias("listings"),
            F.count("*").alias("versions"),
            F.count_distinct("taxpayer").alias("people"),
        )
        .filter(F.col("listings") > 1)
        .withColumn("kind", duplicate_kind)
    )


def null_attribute_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which null attributes drop candidacies from the star schema, and the votes affected."""
    return report_losses_by_attribute(
        VOTES.read(spark, data_dir), CANDIDATES.read(spark, data_dir)
    )


def reconcile_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each race's votes as kept, double-counted, dropped or unmatched."""
    return reconcile_votes(
        VOTES.read(spark, data_dir), CANDIDATES.read(spark, data_dir)
    )


def duplicate_ballot_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ballot numbers duplicated within a race, which inflate votes through join fan-out."""
    return find_duplicate_listings(CANDIDATES.read(spark, data_dir))
