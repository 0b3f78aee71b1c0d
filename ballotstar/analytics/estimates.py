"""Approximate queries that use sketches and sampling to trade exactness for a single pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.analytics.alliances import explode_party_pairs
from ballotstar.analytics.tallies import sum_positive_votes, group_share, valid_votes
from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import (
    for_offices,
    is_valid_ballot,
    valid_voter_id,
    vote_count,
)
from ballotstar.functions.numbers import sum_where, integer_divide
from ballotstar.model import (
    BALLOT_NUMBER,
    MUNICIPALITY,
    OFFICE,
    PARTY,
    RACE_BALLOT_KEY,
    ROUND,
    SECTION,
    STATE,
    YEAR,
    Office,
)
from ballotstar.operators.ordering import rank_in_groups
from ballotstar.operators.relational import group_by_hashed_key
from ballotstar.sources.store import Store
from ballotstar.sources.tables import CANDIDATES, VOTES

# 2^14 entries give a standard error below 0.9%, and keep small sets exact.
SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
TURNOUT_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

PEOPLE_SKETCHES_TABLE = "people_sketches"


def _select_party_members(candidates: DataFrame) -> DataFrame:
    members = candidates.select(YEAR, PARTY, valid_voter_id().alias("person"))
    return members.filter(all_not_null(PARTY, "person"))


def build_people_sketches(candidates: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of candidate voter IDs per year and party."""
    members = _select_party_members(candidates)
    return members.groupBy(YEAR, PARTY).agg(
        F.hll_sketch_agg("person", SKETCH_LG_K).alias("sketch")
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct people over a cube of year and party."""
    distinct_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube(YEAR, PARTY).agg(distinct_count.alias("people"))


def estimate_party_overlap(candidates: DataFrame) -> DataFrame:
    """Estimate the union and intersection of each party pair's candidates with theta sketches."""
    sketches = _select_party_members(candidates).groupBy(PARTY)
    sketches = sketches.agg(F.theta_sketch_agg("person", SKETCH_LG_K).alias("sketch"))
    all_parties = sketches.agg(F.sort_array(F.collect_list(F.struct(PARTY, "sketch"))))
    a, b = F.col("party_a"), F.col("party_b")
    union_size = F.theta_sketch_estimate(
        F.theta_union(a["sketch"], b["sketch"], SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection(a["sketch"], b["sketch"])
    )
    return explode_party_pairs(all_parties.toDF("parties")).select(
        a[PARTY].alias("party_a"),
        b[PARTY].alias("party_b"),
        union_size.alias("either_people"),
        F.least(intersection_size, union_size).alias("shared_people"),
    )


def estimate_ballot_reach(votes: DataFrame) -> DataFrame:
    """Sum each ballot number's votes and estimate its distinct sections and municipalities."""
    count = F.col("count")

    def approx_distinct_with_votes(column: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(count > 0, column), SKETCH_LG_K)
        )

    return (
        votes.filter(all_not_null(*RACE_BALLOT_KEY, *SECTION) & is_valid_ballot())
        .select(
            *RACE_BALLOT_KEY,
            F.greatest(vote_count(), F.lit(0)).alias("count"),
            F.xxhash64(*SECTION).alias("section"),
            F.xxhash64(MUNICIPALITY).alias("municipality"),
        )
        .groupBy(*RACE_BALLOT_KEY)
        .agg(
            F.sum(count).alias("votes"),
            approx_distinct_with_votes(F.col("section")).alias("sections"),
            approx_distinct_with_votes(F.col("municipality")).alias("municipalities"),
        )
        .filter(F.col("votes") > 0)
    )


def estimate_turnout_quantiles(votes: DataFrame) -> DataFrame:
    """Estimate quantiles of ballots cast per section, for each election and state."""
    group_key = [YEAR, ROUND, OFFICE, STATE]
    quantiles = F.percentile_approx(
        "votes", list(TURNOUT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sum_positive_votes(votes, [*group_key, *SECTION])
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("sections"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(TURNOUT_QUANTILES)
            ),
            F.max("votes").alias("max_turnout"),
        )
    )


def estimate_quick_count(votes: DataFrame, sampling_interval: int = 10) -> DataFrame:
    """Project presidential results from a state-stratified sample, alongside the actual shares.

    The sample is reproducible: it takes the sections whose codes have the lowest SHA-256 hashes.
    """
    election_key = [YEAR, ROUND]
    stratum_key = [YEAR, ROUND, STATE]
    section_votes = valid_votes(
        votes.filter(for_offices(Office.PRESIDENT)),
        [*stratum_key, *SECTION, BALLOT_NUMBER],
    )
    sections = (
        group_by_hashed_key(section_votes, [*stratum_key, *SECTION])
        .agg(F.collect_list(F.struct(BALLOT_NUMBER, "votes")).alias("results"))
        .withColumn("lot", F.sha2(F.concat_ws("|", *SECTION), 256))
    )
    sample_size = integer_divide(
        F.col("group_size") + (sampling_interval - 1), F.lit(sampling_interval)
    )
    weight = F.when(F.col("position") <= sample_size, F.col("group_size") / sample_size)
    return (
        rank_in_groups(sections, stratum_key, ["lot", *SECTION])
        .select(
            *election_key, weight.otherwise(0.0).alias("weight"), F.inline("results")
        )
        .groupBy(*election_key, BALLOT_NUMBER)
        .agg(
            sum_where(F.col("weight") > 0, "votes").alias("sampled_votes"),
            F.sum(F.col("weight") * F.col("votes")).alias("projected_votes"),
            F.sum("votes").alias("votes"),
        )
        .withColumn("projected_share", group_share("projected_votes", *election_key))
        .withColumn("true_share", group_share("votes", *election_key))
        .drop("votes")
    )


def approx_distinct_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per year and party, then estimate distinct people from the stored table."""
    sketches = build_people_sketches(CANDIDATES.read(spark, data_dir))
    return estimate_distinct_people(
        Store(spark, output_dir).replace(PEOPLE_SKETCHES_TABLE, sketches)
    )


def approx_party_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of candidates shared by each party pair."""
    return estimate_party_overlap(CANDIDATES.read(spark, data_dir))


def approx_section_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of sections and municipalities with votes per ballot number."""
    return estimate_ballot_reach(VOTES.read(spark, data_dir))


def approx_turnout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate turnout quantiles of polling sections, per election and state."""
    return estimate_turnout_quantiles(VOTES.read(spark, data_dir))


def quick_count_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return presidential results projected from a 10% sample of each state's polling sections."""
    return estimate_quick_count(VOTES.read(spark, data_dir))
