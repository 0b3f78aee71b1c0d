"""Geographic vote distribution and section-level relationships between offices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import group_share, group_total, valid_votes
from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import (
    for_offices,
    in_first_round,
    is_personal_ballot,
)
from ballotstar.model import (
    ASSEMBLY_OFFICES,
    BALLOT_NUMBER,
    DEPUTY_OFFICES,
    MUNICIPALITY,
    OFFICE,
    RACE_KEY,
    RACE_BALLOT_KEY,
    SECTION,
    STATE,
    ELECTORAL_UNIT,
    YEAR,
    Office,
)
from ballotstar.operators.matrices import sum_cross_products, to_sparse_vectors
from ballotstar.operators.relational import first_per_key
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import VOTES


def compute_concentration_and_dominance(votes: DataFrame) -> DataFrame:
    """Compute each deputy candidate's vote concentration and dominance across municipalities.

    ``concentration`` is the Herfindahl index of the candidate's votes across municipalities.
    ``dominance`` is the candidate's mean local vote share, weighted by their own votes.
    """
    local_votes = F.col("votes").cast("double")
    total_votes = F.sum("votes").cast("double")
    return (
        valid_votes(
            votes.filter(for_offices(*DEPUTY_OFFICES)), [*RACE_BALLOT_KEY, MUNICIPALITY]
        )
        .withColumn("local_share", group_share("votes", *RACE_KEY, MUNICIPALITY))
        .filter(is_personal_ballot())
        .groupBy(*RACE_BALLOT_KEY)
        .agg(
            F.sum("votes").alias("votes"),
            F.count("*").alias("municipalities"),
            (F.sum(local_votes * local_votes) / (total_votes * total_votes)).alias(
                "concentration"
            ),
            (F.sum(local_votes * F.col("local_share")) / total_votes).alias(
                "dominance"
            ),
            F.min(F.struct(-F.col("votes"), MUNICIPALITY))[MUNICIPALITY].alias(
                "stronghold"
            ),
        )
    )


def compute_ticket_splitting(votes: DataFrame) -> DataFrame:
    """Compute each section's minimum share of voters who split parties across the two chambers."""
    section_key = [YEAR, *SECTION]
    share_gap = F.abs(
        group_share("federal", *section_key) - group_share("state", *section_key)
    )
    return (
        valid_votes(
            votes.filter(in_first_round()),
            [*section_key, "party"],
            federal=for_offices(Office.FEDERAL_DEPUTY),
            state=for_offices(*ASSEMBLY_OFFICES),
        )
        .withColumn("gap", share_gap)
        .filter(all_not_null("gap"))
        .groupBy(*section_key)
        .agg(
            F.sum("federal").alias("federal_votes"),
            F.sum("state").alias("state_votes"),
            F.count_if((F.col("federal") > 0) & (F.col("state") > 0)).alias(
                "shared_parties"
            ),
            F.least(F.sum("gap") / 2, F.lit(1.0)).alias("split_index"),
        )
    )


def compute_coattail_correlation(votes: DataFrame) -> DataFrame:
    """Correlate presidential and deputy vote shares across sections, per state and party.

    Sections where the party received no votes have no row. They are added to the centred sums as
    a single group of zeros, using the formula for combining the variances of two samples.
    """
    section_key = [YEAR, STATE, *SECTION]
    shares = (
        valid_votes(
            votes.filter(in_first_round()),
            [*section_key, "party"],
            president=for_offices(Office.PRESIDENT),
            deputy=for_offices(Office.FEDERAL_DEPUTY),
        )
        .withColumns(
            {
                "x": group_share("president", *section_key),
                "y": group_share("deputy", *section_key),
                "opens_poll": F.col("party")
                == F.min("party").over(Window.partitionBy(*section_key)),
            }
        )
        .filter(all_not_null("x", "y"))
    )
    moments = shares.groupBy(YEAR, STATE, "party").agg(
        F.count("*").alias("rows"),
        F.count_if("opens_poll").alias("opened"),
        *(F.avg(column).alias(f"mean_{column}") for column in "xy"),
        *((F.min(column) < F.max(column)).alias(f"{column}_varies") for column in "xy"),
        *(F.covar_pop(a, b).alias(f"cov_{a}{b}") for a, b in ("xx", "xy", "yy")),
    )
    section_count = F.col("sections")
    coverage = F.col("rows") / F.col("sections")

    def pooled_cov(a: str, b: str) -> Column:
        return F.col(f"cov_{a}{b}") + F.col(f"mean_{a}") * F.col(f"mean_{b}") * (
            1 - coverage
        )

    has_variance = (F.col("rows") < section_count) | (
        F.col("x_varies") & F.col("y_varies")
    )
    pearson = pooled_cov("x", "y") / F.sqrt(pooled_cov("x", "x") * pooled_cov("y", "y"))
    pearson = F.greatest(F.lit(-1.0), F.least(pearson, F.lit(1.0)))
    return (
        moments.withColumn("sections", group_total("opened", YEAR, STATE))
        .filter((F.col("mean_x") > 0) & (F.col("mean_y") > 0))
        .select(
            YEAR,
            STATE,
            "party",
            section_count,
            (F.col("mean_x") * coverage).alias("president_share"),
            (F.col("mean_y") * coverage).alias("deputy_share"),
            F.when((section_count >= 3) & has_variance, pearson).alias("correlation"),
        )
    )


def find_closest_running_partners(votes: DataFrame) -> DataFrame:
    """Find the most similar state deputy candidate for each federal deputy candidate.

    Candidates for the two chambers often campaign as a pair, which shows up as high cosine
    similarity between their per-section vote vectors. The search is exact: every pair that shares
    a section is scored.
    """
    unit_key = [YEAR, ELECTORAL_UNIT]
    section_votes = checkpoint(
        valid_votes(
            votes.filter(in_first_round() & is_personal_ballot()),
            [*unit_key, *SECTION, OFFICE, BALLOT_NUMBER],
            federal=for_offices(Office.FEDERAL_DEPUTY),
            state=for_offices(*ASSEMBLY_OFFICES),
        ).withColumn("candidate", F.concat_ws(":", OFFICE, BALLOT_NUMBER))
    )
    count = (F.col("federal") + F.col("state")).cast("double")
    squared_norms = section_votes.groupBy(
        *unit_key, "candidate", OFFICE, BALLOT_NUMBER
    ).agg(F.sum(count * count))
    federal_norms = squared_norms.toDF(
        *unit_key, "left_feature", OFFICE, BALLOT_NUMBER, "own_squares"
    )
    partner_norms = squared_norms.toDF(
        *unit_key, "right_feature", "partner_office", "partner_number", "squares"
    )

    vectors = to_sparse_vectors(
        section_votes, unit_key, SECTION, "candidate", federal="federal", state="state"
    )
    cosine = F.col("product") / F.sqrt(F.col("own_squares") * F.col("squares"))
    pairs = (
        sum_cross_products(vectors, unit_key, "federal", "state")
        .join(partner_norms, [*unit_key, "right_feature"])
        .join(federal_norms, [*unit_key, "left_feature"])
        .select(
            *unit_key,
            BALLOT_NUMBER,
            # Round to nine decimals so that floating-point error does not break ties.
            (-F.rint(cosine * 1e9)).alias("rank"),
            "partner_office",
            "partner_number",
            cosine.alias("cosine"),
            F.col("overlap").alias("shared_sections"),
        )
    )
    return first_per_key(pairs, [*unit_key, BALLOT_NUMBER]).drop("rank")


def candidate_vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deputy candidate's vote concentration and local dominance."""
    return compute_concentration_and_dominance(VOTES.read(spark, data_dir))


def split_ticket_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lower bound on split-ticket voting for federal and state deputy per section."""
    return compute_ticket_splitting(VOTES.read(spark, data_dir))


def presidential_coattails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each party's deputy and presidential vote shares within each state."""
    return compute_coattail_correlation(VOTES.read(spark, data_dir))


def deputy_vote_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each federal deputy candidate's most likely campaign partner among state candidates."""
    return find_closest_running_partners(VOTES.read(spark, data_dir))
