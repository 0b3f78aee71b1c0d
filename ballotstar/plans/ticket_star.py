"""Star schema for party tickets, with party, coalition and race dimensions.

Each pipeline stage, from extracting dimension members to loading the database table, is a separate
job. Use this module as the reference example when defining a new star schema.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.election import for_offices
from ballotstar.model import COALITION, MUNICIPAL_OFFICES, PARTY, RACE_KEY, RACE_STATE
from ballotstar.operators.dimensions import (
    PREVIOUS_ID,
    Dimension,
    Star,
    attach_foreign_key,
    build_dimension,
    derive_fact,
    extract_members,
    merge_members,
)
from ballotstar.operators.ordering import add_row_number
from ballotstar.operators.relational import rename, union_all
from ballotstar.plans.exchange import (
    DB_LOAD_FORMAT,
    export_tables,
    open_export,
    reload_table,
)
from ballotstar.plans.scans import drop_extraction_timestamp
from ballotstar.plans.warehouse import refresh_dimension, refresh_dimensions, store_star
from ballotstar.sources.databases import CatalogDatabase
from ballotstar.sources.scratch import new_scratch_path
from ballotstar.sources.store import Store
from ballotstar.sources.tables import CANDIDATES, COALITIONS

PARTIES = Dimension(
    "dim_party", [PARTY, "sigla_partido", "nome_partido"], "id_dim_party"
)
ALLIANCES = Dimension(
    "dim_coalition",
    [COALITION, "sigla_coligacao", "nome_coligacao", "composicao_coligacao"],
    "id_dim_coalition",
)
RACES = Dimension("dim_race", [*RACE_KEY, RACE_STATE], "id_dim_race", key=RACE_KEY)
TICKET_STAR = Star("fact_tickets", [PARTIES, ALLIANCES, RACES])

# Maps coalition column names in the candidates table to those in the coalition dimension.
_CANDIDATE_COLUMN_MAPPING = {
    "codigo_legenda": COALITION,
    "sigla_legenda": "sigla_coligacao",
    "composicao_legenda": "composicao_coligacao",
}


def coalition_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct coalition members with no missing attributes from the tickets."""
    return extract_members(COALITIONS.read(spark, data_dir), ALLIANCES)


def races_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races with their ``position`` in natural key order.

    Keys are strings and sort lexicographically, so office 11 precedes 3.
    """
    return add_row_number(
        extract_members(COALITIONS.read(spark, data_dir), RACES),
        RACES.order,
        "position",
    )


def coalition_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coalition dimension with surrogate keys and one member per name variant."""
    return build_dimension(COALITIONS.read(spark, data_dir), ALLIANCES)


def consolidated_coalitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coalition dimension deduplicated by code, keeping the max of each attribute."""
    return build_dimension(
        COALITIONS.read(spark, data_dir), replace(ALLIANCES, consolidated=True)
    )


def coalitions_of_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the name variants from the candidates table into the tickets' coalition dimension."""
    candidacies = rename(CANDIDATES.read(spark, data_dir), _CANDIDATE_COLUMN_MAPPING)
    return merge_members(coalition_dimension(spark, data_dir), candidacies, ALLIANCES)


def candidacy_coalition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each candidacy's coalition id and names in the dimension by coalition code."""
    candidacies = rename(CANDIDATES.read(spark, data_dir), _CANDIDATE_COLUMN_MAPPING)
    coalition_codes = candidacies.select(*RACE_KEY, PARTY, COALITION)
    return attach_foreign_key(
        coalition_codes, coalition_dimension(spark, data_dir), ALLIANCES
    )


def refreshed_coalition_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored coalition dimension with general, then municipal tickets and return it."""
    store = Store(spark, output_dir)
    for tickets in _split_general_and_municipal(COALITIONS.read(spark, data_dir)):
        refresh_dimension(store, ALLIANCES, tickets)
    return store.read(ALLIANCES.name)


def ticket_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all dimensions of the ticket star schema and return the union of their members."""
    tickets = COALITIONS.read(spark, data_dir)
    tables = refresh_dimensions(
        Store(spark, output_dir), TICKET_STAR.dimensions, tickets
    )
    return union_all(
        members.select(F.lit(name).alias("dimension"), "*").drop(PREVIOUS_ID)
        for name, members in tables.items()
    )


def ticket_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the ticket star schema and return its facts, one per ticket."""
    snapshot = store_star(
        Store(spark, output_dir), TICKET_STAR, COALITIONS.read(spark, data_dir)
    )
    return snapshot.read(TICKET_STAR.fact)


def exported_coalition_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the coalition dimension as gzip CSV and read it back."""
    tables = {ALLIANCES.name: coalition_dimension(spark, data_dir)}
    return export_tables(spark, tables, output_dir).read(ALLIANCES.name)


def appended_ticket_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the general, then the municipal ticket facts to gzip CSV, and read them back."""
    tickets = COALITIONS.read(spark, data_dir)
    dimensions = refresh_dimensions(Store(spark), TICKET_STAR.dimensions, tickets)
    export = open_export(spark, output_dir)
    for batch in _split_general_and_municipal(tickets):
        export.append(TICKET_STAR.fact, derive_fact(batch, TICKET_STAR, dimensions))
    return export.read(TICKET_STAR.fact)


def loaded_ticket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tickets via semicolon-delimited files into a table keyed by race and party."""
    tickets = drop_extraction_timestamp(COALITIONS.read(spark, data_dir))
    file_format = replace(DB_LOAD_FORMAT, separator=";")
    path = new_scratch_path(spark, "tickets")
    file_format.write(tickets, path)
    database = CatalogDatabase.scratch(spark)
    reload_table(
        database, "tickets", [path], tickets.schema, file_format, key=[*RACE_KEY, PARTY]
    )
    return database.read("tickets")


def _split_general_and_municipal(tickets: DataFrame) -> list[DataFrame]:
    is_municipal = for_offices(*MUNICIPAL_OFFICES)
    return [tickets.filter(~is_municipal), tickets.filter(is_municipal)]
