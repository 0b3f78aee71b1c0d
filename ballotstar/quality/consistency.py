"""Internal consistency checks for the source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import extraction_timestamp
from ballotstar.model import (
    CANDIDATE_COLUMNS,
    COALITION,
    VOTE_COUNT,
    MUNICIPALITY,
    OFFICE,
    RACE_KEY,
    RACE_BALLOT_KEY,
    ROUND,
    SECTION,
    TAXPAYER_ID,
    YEAR,
)
from ballotstar.operators.joins import join_on
from ballotstar.operators.relational import group_by_hashed_key
from ballotstar.plans.rollups import sum_votes
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES

MUNICIPALITY_ATTRIBUTES = (
    "nome_municipio",
    "cod_mun_ibge",
    "codigo_micro",
    "codigo_meso",
    "uf",
)


def find_revised_attributes(candidates: DataFrame) -> DataFrame:
    """Return one row per attribute that differs between a candidacy's first and latest extraction.

    Few candidacies are extracted more than once. They are identified from the key columns first,
    so that only their wide rows are sorted and compared.
    """
    candidacy_key = [*RACE_BALLOT_KEY, TAXPAYER_ID]
    duplicate_keys = (
        candidates.groupBy(*candidacy_key).count().filter(F.col("count") > 1)
    )
    version = F.struct(
        extraction_timestamp().alias("at"), F.array(*CANDIDATE_COLUMNS).alias("values")
    )
    changes = F.arrays_zip(
        F.lit(list(CANDIDATE_COLUMNS)), "first.values", "last.values"
    )
    return (
        join_on(
            candidates.filter(extraction_timestamp().isNotNull()),
            duplicate_keys,
            candidacy_key,
            "semi",
        )
        .groupBy(*candidacy_key)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .select(
            *candidacy_key,
            F.inline(changes).alias("column_name", "old_value", "new_value")
        )
        .filter(~F.equal_null("old_value", "new_value"))
    )


def find_geography_conflicts(votes: DataFrame) -> DataFrame:
    """Return the conflicting values of each municipality attribute, including nulls.

    The most frequent non-null value in each conflict is flagged as ``preferred``.
    """
    # Pre-aggregate so that the unpivot's 5x row expansion is not applied to the raw rows.
    combination_counts = (
        votes.filter(all_not_null(MUNICIPALITY))
        .groupBy(MUNICIPALITY, YEAR, *MUNICIPALITY_ATTRIBUTES)
        .count()
    )
    value_counts = (
        combination_counts.unpivot(
            [MUNICIPALITY, YEAR, "count"],
            MUNICIPALITY_ATTRIBUTES,
            "column_name",
            "found_value",
        )
        .groupBy(MUNICIPALITY, "column_name", "found_value")
        .agg(
            F.sum("count").alias("vote_rows"),
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
        )
    )
    attribute_window = Window.partitionBy(MUNICIPALITY, "column_name")
    ranking_window = attribute_window.orderBy(
        F.isnull("found_value"), F.desc("vote_rows"), "found_value"
    )
    return (
        value_counts.withColumn("preferred", F.row_number().over(ranking_window) == 1)
        .withColumn("variants", F.count("*").over(attribute_window))
        .filter(F.col("variants") > 1)
        .drop("variants")
    )


def find_composition_mismatches(coalitions: DataFrame) -> DataFrame:
    """Return parties found in a coalition's declared composition or its tickets, but not both."""
    coalition_key = [*RACE_KEY, COALITION]
    # Position 0 is the ticket's own party; later positions come from the declared composition.
    declared_parties = F.split(F.coalesce("composicao_coligacao", F.lit("")), "/")
    exploded_parties = F.posexplode(
        F.array_prepend(declared_parties, F.col("sigla_partido"))
    )
    return (
        coalitions.filter(all_not_null(*coalition_key))
        .select(*coalition_key, exploded_parties.alias("position", "written"))
        .withColumn("party", F.upper(F.trim("written")))
        .filter(F.trim("written") != "")
        .groupBy(*coalition_key, "party")
        .agg(
            (F.min("position") == 0).alias("listed"),
            (F.max("position") > 0).alias("declared"),
        )
        .filter(F.col("listed") != F.col("declared"))
        .withColumn(
            "problem", F.when(F.col("listed"), "undeclared").otherwise("no_ticket")
        )
        .drop("listed", "declared")
    )


def find_turnout_mismatches(votes: DataFrame) -> DataFrame:
    """Return sections whose vote totals differ between offices in the same year and round."""
    section_round_key = [YEAR, ROUND, *SECTION]
    turnouts = sum_votes(
        votes.filter(all_not_null(*section_round_key)), [*section_round_key, OFFICE]
    )
    turnout = F.col(VOTE_COUNT)
    return (
        group_by_hashed_key(turnouts, section_round_key)
        .agg(
            F.count("*").alias("offices"),
            F.min(F.struct(turnout, OFFICE))[OFFICE].alias("low_office"),
            F.min(turnout).alias("low_turnout"),
            F.min(F.struct(-turnout, OFFICE))[OFFICE].alias("high_office"),
            F.max(turnout).alias("high_turnout"),
        )
        .filter(F.col("low_turnout") != F.col("high_turnout"))
        .select(
            *section_round_key,
            "offices",
            "low_office",
            "low_turnout",
            "high_office",
            "high_turnout"
        )
    )


def candidacy_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes between the first and latest extraction of each candidacy."""
    return find_revised_attributes(CANDIDATES.read(spark, data_dir))


def geography_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting municipality names, census codes and regions, which split rollup groups."""
    return find_geography_conflicts(VOTES.read(spark, data_dir))


def coalition_composition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coalition's declared composition with the parties that hold a ticket in it."""
    return find_composition_mismatches(COALITIONS.read(spark, data_dir))


def section_turnout_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling sections that report different turnouts for offices voted on the same day."""
    return find_turnout_mismatches(VOTES.read(spark, data_dir))
