"""Persist a star schema in a store: full builds, dimension refreshes and incremental merges.

Each job is a single atomic commit, so facts and the surrogate keys they reference always change
together, and a failed job leaves the previous version intact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.numbers import sum_where
from ballotstar.operators.concurrency import map_concurrently
from ballotstar.operators.dimensions import (
    ID,
    PREVIOUS_ID,
    Dimension,
    Star,
    build_dimension,
    derive_fact,
    merge_members,
    recover_fact_inputs,
    replace_members,
)
from ballotstar.operators.relational import union_all
from ballotstar.sources.store import Draft, Snapshot, Store

KEY_CHANGES_TABLE = "key_moves"
# The star schema's input rows. The fact and dimension tables alone do not record which rows
# contributed a dimension member or lacked one.
SOURCE_ROWS_TABLE = "source_rows"
_TARGET_TABLE_COLUMN = "_only_for"


def read_star(snapshot: Snapshot, star: Star) -> dict[str, DataFrame]:
    """Read all tables of ``star`` from a single snapshot, keyed by table name."""
    return {table: snapshot.read(table) for table in star.tables}


def store_star(
    store: Store, star: Star, source: DataFrame, keep_rows: bool = True
) -> Snapshot:
    """Rebuild all tables of ``star`` from ``source``, overwriting the stored ones.

    Args:
        keep_rows: also persist the source rows, which makes later merges exact. If false,
            ``source`` is scanned once per table, so it should already be materialized.
    """
    with store.commit() as draft:
        draft.drop(SOURCE_ROWS_TABLE)
        if keep_rows:
            draft.replace(SOURCE_ROWS_TABLE, _as_source_rows(source, star))
            source = draft.read(SOURCE_ROWS_TABLE)
        _write_dimensions(draft, star.dimensions, source, overwrite=True)
        _write_fact(draft, star, source)
        draft.drop(KEY_CHANGES_TABLE)
    return draft


def refresh_dimensions(
    store: Store,
    dimensions: Sequence[Dimension],
    source: DataFrame,
    overwrite: bool = False,
) -> dict[str, DataFrame]:
    """Merge the members of ``source`` into the stored dimensions, creating any missing tables.

    With ``overwrite``, existing members are discarded instead. In both cases all surrogate keys
    are reassigned, so fact tables must be rekeyed; ``merge_into_star`` does both steps.

    Returns:
        The dimensions keyed by name, each with an extra ``previous_id`` column.
    """
    with store.commit() as draft:
        return _write_dimensions(draft, dimensions, source, overwrite)


def refresh_dimension(
    store: Store, dimension: Dimension, source: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Refresh a single dimension; see ``refresh_dimensions``."""
    return refresh_dimensions(store, [dimension], source, overwrite)[dimension.name]


def merge_into_star(
    store: Store, star: Star, source: DataFrame, replacing: Column | None = None
) -> Snapshot:
    """Merge ``source`` into a stored star schema without needing the inputs of earlier loads.

    The result matches a full rebuild, including surrogate keys: facts are linked to late-arriving
    members, and members with no remaining source rows are deleted. The ``key_moves`` table records
    each member's new and previous id for downstream consumers. A merge that changes no ids leaves
    that table untouched, so a retry cannot erase the mapping written by the original run.

    Args:
        replacing: a predicate on the star schema's source columns. Existing rows that match it are
            replaced by ``source``, which makes the merge idempotent.
    """
    with store.commit() as draft:
        existing_rows = _load_previous_source_rows(draft, star, source)
        if replacing is not None:
            existing_rows = existing_rows.filter(~replacing.eqNullSafe(True))
        draft.replace(
            SOURCE_ROWS_TABLE, _as_source_rows(source, star).unionByName(existing_rows)
        )
        source_rows = draft.read(SOURCE_ROWS_TABLE)

        def get_table_rows(table: str) -> DataFrame:
            return source_rows.filter(
                F.coalesce(_TARGET_TABLE_COLUMN, F.lit(table)) == table
            )

        def rebuild_dimension(dimension: Dimension) -> tuple[DataFrame, bool]:
            name = dimension.name
            stored = (
                draft.read(name)
                if name in draft
                else _empty_dimension(source_rows, dimension)
            )
            members = replace_members(stored, get_table_rows(name), dimension)
            draft.replace(name, members.drop(PREVIOUS_ID))
            unchanged_count = F.count_if(F.col(ID) == F.col(PREVIOUS_ID))
            counts = {
                *members.agg(F.count("*"), unchanged_count).first(),
                stored.count(),
            }
            return (
                members.select(F.lit(name).alias("dimension"), ID, PREVIOUS_ID),
                len(counts) > 1,
            )

        key_mappings, keys_changed = zip(
            *map_concurrently(store.spark, rebuild_dimension, star.dimensions)
        )
        if any(keys_changed) or KEY_CHANGES_TABLE not in draft:
            draft.replace(KEY_CHANGES_TABLE, union_all(key_mappings))
        _write_fact(draft, star, get_table_rows(star.fact))
    return draft


def _as_source_rows(source: DataFrame, star: Star) -> DataFrame:
    return source.select(
        *star.source_columns, F.lit(None).cast("string").alias(_TARGET_TABLE_COLUMN)
    )


def _empty_dimension(source_rows: DataFrame, dimension: Dimension) -> DataFrame:
    return source_rows.select(
        F.lit(None).cast("bigint").alias(ID), *dimension.columns
    ).limit(0)


def _load_previous_source_rows(
    draft: Draft, star: Star, source: DataFrame
) -> DataFrame:
    """Load the source rows of the stored star schema.

    If they were not persisted, they are reconstructed from the dimension and fact tables, and each
    row applies only to the table it came from. A reconstructed fact cannot recover a lost foreign
    key, and a reconstructed member can only be replaced by a predicate on its own columns.
    """
    if SOURCE_ROWS_TABLE in draft:
        return draft.read(SOURCE_ROWS_TABLE)
    tables = {name: draft.read(name) for name in star.tables if name in draft}
    recovered = {
        d.name: tables[d.name].select(*d.columns)
        for d in star.dimensions
        if d.name in tables
    }
    if star.fact in tables:
        recovered[star.fact] = recover_fact_inputs(star, tables)
    tagged = (
        df.withColumn(_TARGET_TABLE_COLUMN, F.lit(name))
        for name, df in recovered.items()
    )
    return union_all([_as_source_rows(source, star).limit(0), *tagged])


def get_foreign_key_references(snapshot: Snapshot, star: Star) -> DataFrame:
    """Unpivot the fact table's foreign keys into ``dimension`` and ``id`` columns."""
    foreign_keys = [F.col(dim.foreign_key).alias(dim.name) for dim in star.dimensions]
    return snapshot.read(star.fact).unpivot([], foreign_keys, "dimension", ID)


def audit_star(snapshot: Snapshot, star: Star) -> DataFrame:
    """Check surrogate keys and referential integrity for each dimension of a stored star schema.

    In a valid star schema the ids are ``dense`` (1 to N) and there are no ``orphan_facts``. A
    member is unused if another with the same natural key has a higher id, and a fact is unkeyed if
    its foreign key is null.
    """
    dimension_ids = [
        snapshot.read(dim.name).select(F.lit(dim.name).alias("dimension"), ID)
        for dim in star.dimensions
    ]
    members, facts = F.col("members"), F.col("facts")
    member_id = F.when(members > 0, F.col(ID))
    is_dense = F.every((members == 0) | ((members == 1) & (F.zeroifnull(ID) > 0))) & (
        F.zeroifnull(F.max(member_id)) == F.sum(members)
    )
    return (
        union_all(
            [
                get_foreign_key_references(snapshot, star).withColumn(
                    "is_fact", F.lit(True)
                ),
                *dimension_ids,
            ]
        )
        .groupBy("dimension", ID)
        .agg(
            F.count_if(F.isnull("is_fact")).alias("members"),
            F.count("is_fact").alias("facts"),
        )
        .groupBy("dimension")
        .agg(
            is_dense.alias("dense"),
            F.sum(members).alias("members"),
            sum_where(facts == 0, "members").alias("unused_members"),
            sum_where(F.isnull(ID), "facts").alias("unkeyed_facts"),
            sum_where(F.isnotnull(ID) & (members == 0), "facts").alias("orphan_facts"),
        )
    )


def _write_dimensions(
    draft: Draft, dimensions: Sequence[Dimension], source: DataFrame, overwrite: bool
) -> dict[str, DataFrame]:
    def write_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        if dimension.name in draft and not overwrite:
            members = merge_members(draft.read(dimension.name), source, dimension)
        else:
            members = build_dimension(source, dimension)
            members = members.withColumn(PREVIOUS_ID, F.lit(None).cast("bigint"))
        draft.replace(dimension.name, members.drop(PREVIOUS_ID))
        return dimension.name, members

    return dict(map_concurrently(source.sparkSession, write_dimension, dimensions))


def _write_fact(draft: Draft, star: Star, source: DataFrame) -> None:
    tables = {
        dimension.name: draft.read(dimension.name) for dimension in star.dimensions
    }
    draft.replace(star.fact, derive_fact(source, star, tables))
