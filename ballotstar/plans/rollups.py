"""Vote rollups by regional and political level. No rollup drops or double-counts votes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.election import vote_count
from ballotstar.model import (
    BALLOT_NUMBER,
    COALITION,
    VOTE_COUNT,
    MUNICIPALITY,
    PARTY,
    RACE_KEY,
    RACE_BALLOT_KEY,
    STATE,
    VOTE_COLUMNS,
    YEAR,
    ZONE,
    PoliticalLevel,
    RegionalLevel,
)
from ballotstar.operators.joins import join_on
from ballotstar.operators.portions import Portions
from ballotstar.operators.relational import sum_by_other_columns, union_all
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES


def sum_votes(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the parseable vote counts by ``keys``, treating null as a regular key value."""
    return sum_by_other_columns(
        votes.select(*keys, vote_count().alias(VOTE_COUNT)), VOTE_COUNT
    )


def aggregate_votes_to_level(
    votes: DataFrame, level: int, partitioning: Portions | None = None
) -> DataFrame:
    """Aggregate section votes to a regional ``level``. An unknown level raises ``ValueError``.

    Args:
        partitioning: how to partition the votes before aggregation. Levels finer than micro-region
            have too many groups for the scan tasks to hold in memory, so by default they are
            repartitioned by location and year.
    """
    level = RegionalLevel(level)
    if (
        partitioning is None
        and level > RegionalLevel.MICRO_REGION
        and not votes.isStreaming
    ):
        partitioning = Portions.of(votes, _location_year_keys(level))
    if partitioning is None:
        return sum_votes(votes, level.group_columns)
    return partitioning.reduce(votes, lambda df: sum_votes(df, level.group_columns))


def aggregate_votes_to_levels(
    votes: DataFrame, levels: Iterable[int] = RegionalLevel
) -> DataFrame:
    """Aggregate votes to several regional levels in one table.

    Geographic columns that do not apply to a row's level are null.

    The votes are shuffled once, by zone, to compute the section and municipality-zone totals. The
    latter are much smaller and are repartitioned by race and ballot number. Every level groups by
    those keys, so the coarser levels are aggregated without shuffling the exploded rows.
    """
    requested_levels = sorted({RegionalLevel(level) for level in levels})
    if not requested_levels:
        raise ValueError("at least one regional level is needed")
    section = RegionalLevel.SECTION
    zone = RegionalLevel.MUNICIPALITY_ZONE
    finest_level = section if section in requested_levels else zone
    partitioning = Portions.of(votes, _location_year_keys(zone))
    base_totals = aggregate_votes_to_level(votes, finest_level, partitioning)
    level_dfs = (
        [base_totals.withColumn("regional_level", F.lit(section.value))]
        if section in requested_levels
        else []
    )
    if coarser_levels := [level for level in requested_levels if level != section]:
        if finest_level != zone:
            base_totals = sum_by_other_columns(
                base_totals.select(*zone.group_columns, VOTE_COUNT), VOTE_COUNT
            )
        level_dfs.append(
            _rollup_to_levels(
                base_totals.repartition(partitioning.tasks, *RACE_BALLOT_KEY),
                coarser_levels,
            )
        )
    totals = union_all(level_dfs)
    return totals.select(
        "regional_level", *(c for c in VOTE_COLUMNS if c in totals.columns)
    )


def _location_year_keys(level: RegionalLevel) -> list[str]:
    """Return the year and location keys of ``level``, which determine most of its string values."""
    return [c for c in (YEAR, STATE, MUNICIPALITY, ZONE) if c in level.group_columns]


def _rollup_to_levels(totals: DataFrame, levels: Sequence[RegionalLevel]) -> DataFrame:
    """Roll up ``totals`` to ``levels``. Unlike grouping sets, this preserves their partitioning."""

    def mask_by_level(column: str) -> Column:
        levels_with_column = [
            level.value for level in levels if column in level.group_columns
        ]
        if len(levels_with_column) == len(levels):
            return F.col(column)
        return F.when(
            F.col("regional_level").isin(levels_with_column), F.col(column)
        ).alias(column)

    columns = [
        c for c in VOTE_COLUMNS if any(c in level.group_columns for level in levels)
    ]
    exploded = totals.withColumn(
        "regional_level", F.explode(F.lit([level.value for level in levels]))
    )
    exploded = exploded.select(
        "regional_level", *map(mask_by_level, columns), VOTE_COUNT
    )
    return sum_by_other_columns(exploded, VOTE_COUNT)


def build_party_coalition_lookup(coalitions: DataFrame) -> DataFrame:
    """Return one row per race and party with a ticket, keeping the max coalition code."""
    return coalitions.groupBy(*RACE_KEY, PARTY).agg(F.max(COALITION).alias(COALITION))


def aggregate_votes_by_political_level(
    votes: DataFrame,
    candidates: DataFrame,
    coalitions: DataFrame,
    levels: Iterable[int] = PoliticalLevel,
) -> DataFrame:
    """Aggregate each race's votes by candidate, party and coalition.

    A vote is attributed to its candidate's party, falling back to the ballot number if a party
    with that number has a ticket. Votes unmatched at a level are grouped under a null
    ``group_code``, so a race has the same total at every level.
    """
    candidate_parties = candidates.groupBy(*RACE_BALLOT_KEY).agg(
        F.max(PARTY).alias("candidate_party")
    )
    # Force sort-merge joins: these lookups grow with the number of races, but compress so well
    # that Spark would otherwise broadcast them.
    candidate_parties = candidate_parties.hint("merge")
    tickets = build_party_coalition_lookup(coalitions).hint("merge")
    party_labels = tickets.select(
        *RACE_KEY, F.col(PARTY).alias(BALLOT_NUMBER), F.col(PARTY).alias("label_party")
    )

    ballots = sum_votes(votes, RACE_BALLOT_KEY)
    ballots = join_on(
        ballots,
        candidate_parties.withColumn("candidate", F.col(BALLOT_NUMBER)),
        RACE_BALLOT_KEY,
    )
    ballots = join_on(ballots, party_labels, RACE_BALLOT_KEY)
    ballots = ballots.withColumn(PARTY, F.coalesce("candidate_party", "label_party"))
    ballots = join_on(ballots, tickets, [*RACE_KEY, PARTY])

    group_columns = {
        PoliticalLevel.CANDIDATE: "candidate",
        PoliticalLevel.PARTY: PARTY,
        PoliticalLevel.COALITION: COALITION,
    }
    group_structs = [
        F.struct(
            F.lit(level.value).alias("political_level"),
            F.col(group_columns[level]).alias("group_code"),
        )
        for level in sorted(set(map(PoliticalLevel, levels)))
    ]
    return (
        ballots.select(*RACE_KEY, VOTE_COUNT, F.inline(F.array(*group_structs)))
        .groupBy("political_level", *RACE_KEY, "group_code")
        .agg(F.sum(VOTE_COUNT).alias(VOTE_COUNT))
    )


def rollup_votes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate votes at all nine regional levels, from nation to polling section."""
    return aggregate_votes_to_levels(VOTES.read(spark, data_dir))


def rollup_votes_by_politics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each race's votes by candidate, party and coalition."""
    return aggregate_votes_by_political_level(
        VOTES.read(spark, data_dir),
        CANDIDATES.read(spark, data_dir),
        COALITIONS.read(spark, data_dir),
    )
