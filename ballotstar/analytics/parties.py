"""First-round party support by election year and geography."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import group_share, group_total, valid_votes
from ballotstar.functions.election import (
    for_offices,
    has_four_digit_year,
    in_first_round,
    next_term_year,
)
from ballotstar.functions.numbers import exact_product, sum_where
from ballotstar.model import (
    CONTEST_KEY,
    GENERAL_YEARS,
    MUNICIPALITY,
    OFFICE,
    ELECTORAL_UNIT,
    YEAR,
    Office,
)
from ballotstar.operators.ordering import rank_in_groups
from ballotstar.sources.tables import VOTES


def pivot_votes_by_year(
    votes: DataFrame,
    office: str = Office.FEDERAL_DEPUTY,
    years: tuple[str, ...] = GENERAL_YEARS,
) -> DataFrame:
    """Pivot party votes per municipality by year, with null where no party had votes that year."""
    year_conditions = {f"votes_{year}": F.col(YEAR) == year for year in years}
    pivoted = valid_votes(
        votes.filter(for_offices(office) & in_first_round()),
        [MUNICIPALITY, "party"],
        **year_conditions,
    )
    return pivoted.withColumns(
        {
            name: F.when(group_total(name, MUNICIPALITY) > 0, F.col(name))
            for name in year_conditions
        }
    )


def compute_party_swing(votes: DataFrame) -> DataFrame:
    """Compare each party's votes and share per municipality with those of four years earlier."""
    municipality_key = [YEAR, OFFICE, MUNICIPALITY]
    party_votes = valid_votes(
        votes.filter(in_first_round() & has_four_digit_year()),
        [*municipality_key, "party"],
    )
    # Emit each row for both its own year and the next election year to avoid a self-join.
    exploded_years = F.posexplode(F.array(YEAR, next_term_year())).alias(
        "terms_ago", YEAR
    )
    current_votes = F.col("votes")
    previous_votes = F.col("previous_votes")
    current_total = F.col("total")
    previous_total = F.col("previous_total")
    scaled_swing = exact_product(current_votes, previous_total) - exact_product(
        previous_votes, current_total
    )
    trend = (
        F.when(previous_votes == 0, "new")
        .when(current_votes == 0, "gone")
        .when(scaled_swing > 0, "up")
        .when(scaled_swing < 0, "down")
        .otherwise("same")
    )
    return (
        party_votes.select(OFFICE, MUNICIPALITY, "party", "votes", exploded_years)
        .repartition(*municipality_key)
        .groupBy(*municipality_key, "party")
        .agg(
            sum_where(F.col("terms_ago") == 0, "votes").alias("votes"),
            sum_where(F.col("terms_ago") == 1, "votes").alias("previous_votes"),
        )
        .withColumn("total", group_total("votes", *municipality_key))
        .withColumn("previous_total", group_total("previous_votes", *municipality_key))
        .filter((current_total > 0) & (previous_total > 0))
        .select(
            *municipality_key,
            "party",
            current_votes,
            previous_votes,
            (current_votes / current_total).alias("share"),
            (previous_votes / previous_total).alias("previous_share"),
            trend.alias("trend"),
        )
    )


def compute_fragmentation_and_volatility(votes: DataFrame) -> DataFrame:
    """Compute the Laakso-Taagepera effective number of parties and Pedersen index per contest."""
    share = F.col("share")
    contest_stats = (
        valid_votes(
            votes.filter(in_first_round() & has_four_digit_year()),
            [*CONTEST_KEY, "party"],
        )
        .repartition(ELECTORAL_UNIT, OFFICE)
        .withColumn("share", group_share("votes", *CONTEST_KEY))
        .groupBy(*CONTEST_KEY)
        .agg(
            F.count("*").alias("parties"),
            (1 / F.sum(share * share)).alias("effective_parties"),
            F.map_from_entries(F.collect_list(F.struct("party", share))).alias(
                "shares"
            ),
        )
    )

    def abs_share_change(_party: Column, current: Column, previous: Column) -> Column:
        return F.abs(F.coalesce(current, F.lit(0.0)) - F.coalesce(previous, F.lit(0.0)))

    constituency_window = Window.partitionBy(ELECTORAL_UNIT, OFFICE).orderBy(YEAR)
    changes = F.map_values(
        F.map_zip_with("shares", "previous_shares", abs_share_change)
    )
    # Clamp the sum, since floating-point error could push the volatility of a full turnover above 1.
    total_change = F.aggregate(
        changes,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda acc: F.least(acc, F.lit(2.0)),
    )
    return (
        contest_stats.withColumn("previous_year", F.lag(YEAR).over(constituency_window))
        .withColumn("previous_shares", F.lag("shares").over(constituency_window))
        .withColumn("volatility", total_change / 2)
        .drop("shares", "previous_shares")
    )


def compute_party_nationalization(votes: DataFrame) -> DataFrame:
    """Compute one minus the Gini coefficient of each party's shares across all municipalities.

    With the n shares ranked in descending order, this is (2 * sum(rank * share) / sum(share) - 1) / n.
    This avoids a pairwise join and needs no rows for municipalities where the party has no votes.
    """
    municipality_key = [YEAR, OFFICE, MUNICIPALITY]
    party_key = [YEAR, OFFICE, "party"]
    is_first_party = F.col("party") == F.min("party").over(
        Window.partitionBy(*municipality_key)
    )
    shares = valid_votes(
        votes.filter(in_first_round()), [*municipality_key, "party"]
    ).select(
        *municipality_key,
        "party",
        group_share("votes", *municipality_key).alias("share"),
        is_first_party.alias("opens_poll"),
    )
    num_municipalities = F.col("municipalities")
    return (
        rank_in_groups(shares, party_key, [F.desc("share"), MUNICIPALITY])
        .groupBy(*party_key)
        .agg(
            F.count("*").alias("present_in"),
            F.count_if("opens_poll").alias("opened"),
            F.sum("share").alias("shares"),
            F.sum(F.col("position") * F.col("share")).alias("ranked"),
        )
        .withColumn("municipalities", group_total("opened", YEAR, OFFICE))
        .select(
            *party_key,
            num_municipalities,
            "present_in",
            (F.col("shares") / num_municipalities).alias("mean_share"),
            ((2 * F.col("ranked") / F.col("shares") - 1) / num_municipalities).alias(
                "nationalization"
            ),
        )
    )


def party_votes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's federal deputy votes per municipality, with one column per election."""
    return pivot_votes_by_year(VOTES.read(spark, data_dir))


def party_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's swing per municipality since the previous election for the office."""
    return compute_party_swing(VOTES.read(spark, data_dir))


def party_system_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party fragmentation and electoral volatility per constituency and year."""
    return compute_fragmentation_and_volatility(VOTES.read(spark, data_dir))


def party_nationalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how evenly each party's support is distributed across municipalities."""
    return compute_party_nationalization(VOTES.read(spark, data_dir))
