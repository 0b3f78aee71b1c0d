"""Query the source tables by year, office, state, value filters and column list.

All query parameters are optional; omitted ones do not restrict the result.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ballotstar.functions.election import in_slices
from ballotstar.model import (
    BALLOT_NUMBER,
    BALLOT_NAME,
    VOTE_COUNT,
    FEMALE,
    FIRST_ROUND,
    FULL_NAME,
    MUNICIPALITY,
    OFFICE,
    RACE_STATE,
    ROUND,
    SEX,
    TIMESTAMP_COLUMNS,
    STATE,
    ELECTORAL_UNIT,
    VOTER_ID,
    YEAR,
    ZONE,
    Office,
    RegionalLevel,
    list_election_slices,
)
from ballotstar.operators.relational import has_column, select_columns, filter_by_values
from ballotstar.plans.rollups import aggregate_votes_to_level
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES

# Default state for the predefined queries.
CAPITAL_STATE = "DZ"

Code = int | str | None


def drop_extraction_timestamp(df: DataFrame) -> DataFrame:
    """Drop the extraction date and time columns, if present, so they do not affect grouping."""
    return df.drop(*TIMESTAMP_COLUMNS)


def filter_regular_elections(
    df: DataFrame, offices: Iterable[int | str] = Office
) -> DataFrame:
    """Filter to the given ``offices`` in their regular election years."""
    return df.filter(in_slices(list_election_slices(offices)))


def filter_by_year_and_office(
    df: DataFrame, year: Code = None, office: Code = None
) -> DataFrame:
    """Filter by year and office. An unknown office raises ``ValueError``."""
    filters = {}
    if year is not None:
        filters[YEAR] = str(year)
    if office is not None:
        filters[OFFICE] = Office(str(office)).value
    return filter_by_values(df, filters)


def filter_by_state(df: DataFrame, state: str | None) -> DataFrame:
    """Filter to votes cast in ``state``, or to the candidacies and tickets of its races."""
    if state is None:
        return df
    return filter_by_values(df, {STATE if has_column(df, STATE) else RACE_STATE: state})


def query_votes(
    votes: DataFrame,
    year: Code = None,
    office: Code = None,
    level: int = RegionalLevel.NATION,
    state: str | None = None,
    filters: Mapping[str, object] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Filter votes and aggregate them to a regional ``level``.

    ``state`` and ``filters`` apply before aggregation, so they may refer to locations finer than
    the level. Only a filter on the vote count applies after aggregation. ``columns`` is a final
    projection and does not regroup or deduplicate rows.
    """
    pre_agg_filters = {
        column.lower(): value for column, value in (filters or {}).items()
    }
    post_agg_filters = (
        {VOTE_COUNT: pre_agg_filters.pop(VOTE_COUNT)}
        if VOTE_COUNT in pre_agg_filters
        else {}
    )
    filtered = filter_by_values(
        filter_by_state(filter_by_year_and_office(votes, year, office), state),
        pre_agg_filters,
    )
    return select_columns(
        filter_by_values(aggregate_votes_to_level(filtered, level), post_agg_filters),
        columns,
    )


def query_listings(
    listings: DataFrame,
    year: Code = None,
    office: Code = None,
    state: str | None = None,
    filters: Mapping[str, object] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Filter candidates or coalitions. By default, only the extraction timestamp is dropped."""
    filtered = filter_by_values(
        filter_by_state(filter_by_year_and_office(listings, year, office), state),
        filters or {},
    )
    return (
        select_columns(filtered, columns)
        if columns
        else drop_extraction_timestamp(filtered)
    )


def scan_votes(
    spark: SparkSession, data_dir: str, state: str = CAPITAL_STATE
) -> DataFrame:
    """Return a state's first-round votes for federal deputy in 2014, by municipality and zone."""
    return query_votes(
        VOTES.read(spark, data_dir),
        year=2014,
        office=Office.FEDERAL_DEPUTY,
        level=RegionalLevel.MUNICIPALITY_ZONE,
        state=state,
        filters={ROUND: FIRST_ROUND},
        columns=[MUNICIPALITY, "nome_municipio", ZONE, BALLOT_NUMBER, VOTE_COUNT],
    )


def scan_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the women whose candidacy for councillor was approved in 2016."""
    return query_listings(
        CANDIDATES.read(spark, data_dir),
        year=2016,
        office=Office.COUNCILLOR,
        filters={SEX: FEMALE, "des_situacao_candidatura": "DEFERIDO"},
        columns=[
            RACE_STATE,
            ELECTORAL_UNIT,
            BALLOT_NUMBER,
            FULL_NAME,
            BALLOT_NAME,
            "sigla_partido",
            VOTER_ID,
            "desc_sit_tot_turno",
        ],
    )


def scan_coalitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coalition tickets in the 2012 mayoral races."""
    return query_listings(
        COALITIONS.read(spark, data_dir),
        year=2012,
        office=Office.MAYOR,
        filters={"tipo_legenda": "COLIGAÇÃO"},
    )
