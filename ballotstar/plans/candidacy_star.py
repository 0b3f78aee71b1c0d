"""The election star schema: one fact per candidacy and round, with attributes, person and total.

Jobs write to the cluster's shared scratch directory when no ``output_dir`` is given.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.election import in_slices
from ballotstar.model import (
    BALLOT_NAME,
    CANDIDATE_COLUMNS,
    FULL_NAME,
    GENERAL_OFFICES,
    MUNICIPAL_OFFICES,
    OFFICE,
    ROUND,
    TAXPAYER_ID,
    TOTAL_VOTES,
    ELECTORAL_UNIT,
    VOTER_ID,
    YEAR,
    ElectionSlice,
    list_election_slices,
)
from ballotstar.operators.dimensions import (
    ID,
    Dimension,
    Star,
    build_dimension,
    join_dimension_attributes,
)
from ballotstar.operators.relational import union_all
from ballotstar.plans.exchange import import_star, export_tables, open_export
from ballotstar.plans.totals import compute_candidacy_totals
from ballotstar.plans.warehouse import (
    SOURCE_ROWS_TABLE,
    audit_star,
    read_star,
    store_star,
)
from ballotstar.sources.databases import Database
from ballotstar.sources.scratch import new_scratch_path
from ballotstar.sources.store import Snapshot, Store
from ballotstar.sources.tables import CANDIDATES, VOTES

GENERAL_SLICES = tuple(list_election_slices(GENERAL_OFFICES))
MUNICIPAL_SLICES = tuple(list_election_slices(MUNICIPAL_OFFICES))

# Table names, columns and keys of the published star schema.
CANDIDACY_KEY = (YEAR, TAXPAYER_ID, ROUND, ELECTORAL_UNIT)
CANDIDACIES = Dimension(
    name="dim_info_ano",
    columns=CANDIDATE_COLUMNS,
    foreign_key="id_dim_info_ano",
    key=CANDIDACY_KEY,
    nullable=[VOTER_ID],
    is_grain=True,
)
PEOPLE = Dimension(
    name="dim_candidato",
    columns=[FULL_NAME, BALLOT_NAME, VOTER_ID],
    foreign_key="id_dim_candidato",
    key=VOTER_ID,
    consolidated=True,
)
VOTE_TOTALS = Dimension(
    name="dim_votacao",
    columns=[YEAR, TAXPAYER_ID, ROUND, TOTAL_VOTES, ELECTORAL_UNIT],
    foreign_key="id_dim_votacao",
    key=CANDIDACY_KEY,
)
ELECTION_STAR = Star("fact_candidatos", [CANDIDACIES, PEOPLE, VOTE_TOTALS])

# Variant that preserves all votes. Rows without a candidate share one natural key per race, so the
# total is stored as a measure on each fact.
LOSSLESS_STAR = Star(
    ELECTION_STAR.fact,
    [
        replace(CANDIDACIES, nullable=CANDIDACIES.columns),
        replace(PEOPLE, nullable=[FULL_NAME, BALLOT_NAME]),
        replace(VOTE_TOTALS, nullable=VOTE_TOTALS.columns),
    ],
    measures=[TOTAL_VOTES],
)


class StarDirectory:
    """Output directory of a star schema, with Parquet in ``tables`` and CSV in ``export``."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        output_dir = output_dir or new_scratch_path(spark, "star")
        self.store = Store(spark, f"{output_dir}/tables")
        self.export_dir = f"{output_dir}/export"

    def adopt(self, source_dir: str) -> Snapshot:
        """Import an existing election star schema from ``<table>.csv.gz`` in ``source_dir``."""
        return import_star(self.store, ELECTION_STAR, source_dir, numbers=[TOTAL_VOTES])

    def export(self, upper_case: bool | None = None) -> Snapshot:
        """Export the star schema's tables as gzip CSV, unless the export is already up to date.

        ``upper_case`` controls header casing and defaults to the previous export's setting.
        """
        spark = self.store.spark
        snapshot = self.store.current()
        previous_export = open_export(spark, self.export_dir).current()
        if upper_case is None:
            upper_case = previous_export.notes.get("upper_case", False)
        metadata = {"source_commit": snapshot.number, "upper_case": upper_case}
        if previous_export.notes == metadata:
            return previous_export
        tables = {
            table: snapshot.read(table)
            for table in snapshot.tables
            if table != SOURCE_ROWS_TABLE
        }
        if upper_case:
            tables = {
                name: df.toDF(*map(str.upper, df.columns))
                for name, df in tables.items()
            }
        return export_tables(spark, tables, self.export_dir, **metadata)


def star_source(
    spark: SparkSession,
    data_dir: str,
    slices: Sequence[ElectionSlice] = GENERAL_SLICES,
    keep_nulls: bool = False,
) -> DataFrame:
    """Compute candidacy totals for ``slices``, reading only the matching source data."""
    slice_filter = in_slices(slices)
    votes_df = VOTES.read(spark, data_dir)
    candidates_df = CANDIDATES.read(spark, data_dir)
    return compute_candidacy_totals(
        votes_df.filter(slice_filter), candidates_df.filter(slice_filter), keep_nulls
    )


def _build_election_star(store: Store, data_dir: str) -> Snapshot:
    return store_star(store, ELECTION_STAR, star_source(store.spark, data_dir))


def election_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, store and export the general election star schema, and return its fact table."""
    star_dir = StarDirectory(spark, output_dir)
    snapshot = _build_election_star(star_dir.store, data_dir)
    star_dir.export()
    return snapshot.read(ELECTION_STAR.fact)


def municipal_star_with_nulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the star schema for mayors and councillors, preserving all votes."""
    source_df = star_source(spark, data_dir, MUNICIPAL_SLICES, keep_nulls=True)
    snapshot = store_star(
        StarDirectory(spark, output_dir).store, LOSSLESS_STAR, source_df
    )
    return snapshot.read(LOSSLESS_STAR.fact)


def candidacy_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store only ``dim_info_ano``: every distinct candidacy with its 43 attributes."""
    return _store_single_dimension(CANDIDACIES, spark, data_dir, output_dir)


def person_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store only ``dim_candidato``: one row per voter ID."""
    return _store_single_dimension(PEOPLE, spark, data_dir, output_dir)


def vote_total_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store only ``dim_votacao``: the vote total of each candidacy."""
    return _store_single_dimension(VOTE_TOTALS, spark, data_dir, output_dir)


def _store_single_dimension(
    dimension: Dimension, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    dimension_df = build_dimension(star_source(spark, data_dir), dimension)
    return Store(spark, output_dir).replace(dimension.name, dimension_df)


def list_published_members(database: Database) -> DataFrame:
    """Return the union of the three published dimension tables, tagged with ``table_name``."""
    table_names = [dimension.name for dimension in ELECTION_STAR.dimensions]
    members_df = union_all(
        database.read(name).withColumn("table_name", F.lit(name))
        for name in table_names
    )
    return members_df.select(
        "table_name", ID, *CANDIDACY_KEY, VOTER_ID, FULL_NAME, BALLOT_NAME, TOTAL_VOTES
    )


def summarize_votes_per_person(snapshot: Snapshot) -> DataFrame:
    """Summarize each person's candidacies, votes and best result from a stored star schema."""
    tables = read_star(snapshot, ELECTION_STAR)
    person_key = PEOPLE.foreign_key
    facts_df = tables[ELECTION_STAR.fact].filter(F.isnotnull(person_key)).distinct()
    facts_df = join_dimension_attributes(
        facts_df, tables[CANDIDACIES.name], CANDIDACIES, [YEAR, OFFICE]
    )
    facts_df = join_dimension_attributes(
        facts_df, tables[VOTE_TOTALS.name], VOTE_TOTALS, [TOTAL_VOTES]
    )
    summary_df = facts_df.groupBy(person_key).agg(
        F.count("*").alias("candidacies"),
        F.size(F.collect_set(YEAR)).cast("bigint").alias("elections"),
        F.sum(TOTAL_VOTES).alias("votes"),
        F.max(F.struct(TOTAL_VOTES, CANDIDACIES.foreign_key, YEAR, OFFICE)).alias(
            "best"
        ),
    )
    return join_dimension_attributes(
        summary_df, tables[PEOPLE.name], PEOPLE, [VOTER_ID, FULL_NAME]
    ).select(
        person_key,
        VOTER_ID,
        FULL_NAME,
        "candidacies",
        "elections",
        "votes",
        F.col("best")[TOTAL_VOTES].alias("best_votes"),
        F.col("best")[YEAR].alias("best_year"),
        F.col("best")[OFFICE].alias("best_office"),
    )


def star_votes_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and summarize each person's votes across all general elections."""
    return summarize_votes_per_person(_build_election_star(Store(spark), data_dir))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and audit it for surrogate key gaps and referential integrity."""
    return audit_star(_build_election_star(Store(spark), data_dir), ELECTION_STAR)
