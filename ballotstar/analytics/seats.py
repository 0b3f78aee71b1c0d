"""Seat allocation and disproportionality in proportional races."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import group_share, valid_votes
from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import (
    ballot_party,
    for_offices,
    is_elected,
    is_personal_ballot,
)
from ballotstar.functions.numbers import sum_or_zero, sum_where, integer_divide
from ballotstar.model import (
    BALLOT_NUMBER,
    COALITION,
    PARTY,
    PROPORTIONAL_OFFICES,
    RACE_KEY,
    RACE_BALLOT_KEY,
)
from ballotstar.operators.relational import union_all
from ballotstar.plans.rollups import build_party_coalition_lookup
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES


def _filter_proportional_races(df: DataFrame) -> DataFrame:
    return df.filter(for_offices(*PROPORTIONAL_OFFICES))


def _get_recorded_winners(candidates: DataFrame) -> DataFrame:
    winners = _filter_proportional_races(candidates).filter(
        all_not_null(*RACE_BALLOT_KEY) & is_elected()
    )
    return winners.select(*RACE_BALLOT_KEY).distinct()


def _aggregate_party_lists(votes: DataFrame, coalitions: DataFrame) -> DataFrame:
    """Sum votes per coalition or standalone party and sort its candidates by descending votes."""
    ballot_votes = valid_votes(
        _filter_proportional_races(votes), RACE_BALLOT_KEY
    ).withColumn(PARTY, ballot_party())
    candidate_struct = F.when(
        is_personal_ballot(), F.struct(-F.col("votes"), BALLOT_NUMBER, "votes")
    )
    return (
        ballot_votes.join(
            build_party_coalition_lookup(_filter_proportional_races(coalitions)),
            [*RACE_KEY, PARTY],
            "left",
        )
        .groupBy(*RACE_KEY, F.coalesce(COALITION, PARTY).alias("list_code"))
        .agg(
            F.sum("votes").alias("list_votes"),
            F.sort_array(F.collect_list(candidate_struct)).alias("ranking"),
        )
    )


def allocate_dhondt_seats(
    votes: DataFrame, candidates: DataFrame, coalitions: DataFrame
) -> DataFrame:
    """Allocate each race's seats to lists by the D'Hondt method, then to each list's candidates.

    Sequential allocation is equivalent to ranking all quotients ``votes / n`` at once. With S seats
    and L lists, a list with vote share f wins at most f * (S + L) seats, so a race needs about
    S + 2L quotients instead of S * L. Quotients are compared by integer part and remainder, because
    a double lacks the precision to distinguish close quotients of large counts.
    """
    seat_counts = (
        _get_recorded_winners(candidates)
        .groupBy(*RACE_KEY)
        .agg(F.count("*").alias("seats"))
    )
    race_window = Window.partitionBy(*RACE_KEY)
    list_votes = F.col("list_votes")
    divisor = F.col("nth")
    max_seats = group_share("list_votes", *RACE_KEY) * (
        F.col("seats") + F.count("*").over(race_window)
    )
    quotient_window = race_window.orderBy(
        integer_divide(list_votes, divisor).desc(),
        (list_votes % divisor / divisor).desc(),
        list_votes.desc(),
        "list_code",
    )
    return (
        _aggregate_party_lists(votes, coalitions)
        .join(seat_counts, list(RACE_KEY))
        .withColumn("reach", (F.floor(max_seats) + 1).cast("int"))
        .withColumn("nth", F.explode(F.sequence(F.lit(1), "reach")))
        .withColumn("winner", F.get("ranking", divisor - 1))
        .drop("ranking")
        .withColumn("seat_no", F.row_number().over(quotient_window))
        .filter(F.col("seat_no") <= F.col("seats"))
        .select(
            *RACE_KEY, "seat_no", "list_code", f"winner.{BALLOT_NUMBER}", "winner.votes"
        )
    )


def compute_gallagher_index(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each race's Gallagher least-squares index and the votes for parties with no seats."""
    seats_won = _get_recorded_winners(candidates).select(
        *RACE_KEY, ballot_party().alias("party"), F.lit(1).alias("seats")
    )
    share_diff = group_share("votes", *RACE_KEY) - group_share("seats", *RACE_KEY)
    return (
        union_all(
            [
                valid_votes(_filter_proportional_races(votes), [*RACE_KEY, "party"]),
                seats_won,
            ]
        )
        .groupBy(*RACE_KEY, "party")
        .agg(sum_or_zero("votes").alias("votes"), sum_or_zero("seats").alias("seats"))
        .withColumn("gap", share_diff)
        .filter(F.isnotnull("gap"))
        .groupBy(*RACE_KEY)
        .agg(
            F.sum("seats").alias("seats"),
            F.sum("votes").alias("valid_votes"),
            F.sqrt(F.sum(F.col("gap") * F.col("gap")) / 2).alias("gallagher"),
            sum_where(F.col("seats") == 0, "votes").alias("wasted_votes"),
        )
    )


def allocate_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning list and candidate for every seat in the proportional races."""
    return allocate_dhondt_seats(
        VOTES.read(spark, data_dir),
        CANDIDATES.read(spark, data_dir),
        COALITIONS.read(spark, data_dir),
    )


def seat_vote_disproportionality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far recorded seat shares deviate from vote shares in each proportional race."""
    return compute_gallagher_index(
        VOTES.read(spark, data_dir), CANDIDATES.read(spark, data_dir)
    )
