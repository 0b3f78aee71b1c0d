"""Candidate career analysis, linking records across elections by voter ID."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import group_share
from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import (
    has_four_digit_year,
    is_elected,
    next_term_year,
    valid_voter_id,
)
from ballotstar.model import CONTEST_KEY, OFFICE, PARTY, ELECTORAL_UNIT, YEAR
from ballotstar.operators.joins import join_on
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import CANDIDATES


def _with_person_id(candidates: DataFrame) -> DataFrame:
    """Add the voter ID as ``person`` and drop rows without a valid ID or four-digit year."""
    df = candidates.withColumn("person", valid_voter_id())
    return df.filter(has_four_digit_year() & all_not_null("person"))


def _aggregate_candidacies(candidates: DataFrame) -> DataFrame:
    """Return one row per person and contest, with ``won`` true if elected in any round."""
    grouped = _with_person_id(candidates).groupBy("person", *CONTEST_KEY)
    return grouped.agg(F.bool_or(is_elected()).alias("won"))


def summarize_careers(candidates: DataFrame) -> DataFrame:
    """Summarize each person's candidacies, wins, sequence of offices and longest losing streak."""
    year = F.col(YEAR).cast("int")
    stages = F.col("stages")
    # Pre-aggregate by year and office to bound the size of each person's collected array.
    careers = (
        _aggregate_candidacies(candidates)
        .groupBy("person", YEAR, OFFICE)
        .agg(F.count("*").alias("runs"), F.count_if("won").alias("wins"))
        .groupBy("person")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("wins").alias("wins"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.min(F.when(F.col("wins") > 0, year)).alias("first_win_year"),
            F.sort_array(F.collect_list(F.struct(YEAR, OFFICE, "runs"))).alias(
                "stages"
            ),
            F.collect_set(F.when(F.col("wins") > 0, F.col(YEAR))).alias(
                "winning_years"
            ),
        )
    )

    def repeat_office(stage: Column) -> Column:
        return F.array_repeat(stage[OFFICE], stage["runs"].cast("int"))

    def encode_outcome(election_year: Column) -> Column:
        return F.when(F.array_contains("winning_years", election_year), "W").otherwise(
            "L"
        )

    outcomes = F.concat_ws(
        "", F.transform(F.array_distinct(stages[YEAR]), encode_outcome)
    )
    return careers.withColumns(
        {
            "career": F.concat_ws(">", F.flatten(F.transform(stages, repeat_office))),
            "losing_streak": F.length(F.array_max(F.split(outcomes, "W"))),
        }
    ).drop("stages", "winning_years")


def count_party_transitions(candidates: DataFrame) -> DataFrame:
    """Count people per year by their previous and current party across consecutive candidacies."""
    person_window = Window.partitionBy("person").orderBy(YEAR)
    return (
        _with_person_id(candidates)
        .filter(all_not_null(PARTY))
        .groupBy("person", YEAR)
        .agg(F.max(PARTY).alias("to_party"), F.bool_or(is_elected()).alias("won"))
        .withColumn("from_party", F.lag("to_party").over(person_window))
        .withColumn("won_before", F.lag("won").over(person_window))
        .filter(all_not_null("from_party"))
        .groupBy(YEAR, "from_party", "to_party")
        .agg(
            F.count("*").alias("people"),
            F.count_if("won_before").alias("elected_before"),
        )
        .withColumn("share", group_share("people", YEAR, "from_party"))
    )


def summarize_incumbent_outcomes(candidates: DataFrame) -> DataFrame:
    """Summarize, per year and office, the winners' outcomes in the election four years later."""
    candidacies = checkpoint(
        _aggregate_candidacies(candidates.filter(all_not_null(ELECTORAL_UNIT)))
    )
    next_candidacies = candidacies.withColumnsRenamed(
        {YEAR: "next_year", "won": "won_again"}
    )
    next_candidates = next_candidacies.select(
        "person", "next_year", F.lit(True).alias("ran")
    ).distinct()
    incumbents = candidacies.filter("won").withColumn("next_year", next_term_year())
    incumbents = join_on(
        incumbents, next_candidacies, ["person", "next_year", ELECTORAL_UNIT, OFFICE]
    )
    return (
        join_on(incumbents, next_candidates, ["person", "next_year"])
        .groupBy(YEAR, OFFICE)
        .agg(
            F.count("*").alias("holders"),
            F.count("won_again").alias("ran_again"),
            F.count_if("won_again").alias("reelected"),
            F.count_if(F.col("ran") & F.isnull("won_again")).alias("ran_elsewhere"),
        )
        .withColumn("reelection_rate", F.try_divide("reelected", "ran_again"))
    )


def career_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's career summary across general and municipal elections."""
    return summarize_careers(CANDIDATES.read(spark, data_dir))


def party_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party-to-party transition counts between consecutive candidacies."""
    return count_party_transitions(CANDIDATES.read(spark, data_dir))


def incumbent_reelection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many incumbents ran again, were re-elected, or ran in a different contest."""
    return summarize_incumbent_outcomes(CANDIDATES.read(spark, data_dir))
