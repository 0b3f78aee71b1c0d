"""Data exchange with external systems: gzip CSV import and export, and full table reloads."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballotstar.operators.concurrency import map_concurrently
from ballotstar.operators.dimensions import ID, Star
from ballotstar.operators.relational import (
    first_per_key,
    select_columns,
    cast_to_bigint,
)
from ballotstar.plans.warehouse import KEY_CHANGES_TABLE, SOURCE_ROWS_TABLE
from ballotstar.sources.databases import Database
from ballotstar.sources.files import HadoopDirectory
from ballotstar.sources.formats import GZIP_CSV, DelimitedText
from ballotstar.sources.headed_files import DelimitedFileReader
from ballotstar.sources.store import Snapshot, Store

# Database bulk loader defaults: CRLF line endings, and only empty strings are treated as null.
DB_LOAD_FORMAT = DelimitedText(line_end="\r\n", compression="none", missing=("",))


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str | None = None,
    **notes,
) -> Snapshot:
    """Export ``tables`` as UTF-8 gzip CSV with headers, atomically replacing previous exports."""
    with open_export(spark, folder).commit() as transaction:
        map_concurrently(
            spark, lambda name: transaction.replace(name, tables[name]), tables
        )
        transaction.notes.update(notes)
    return transaction


def open_export(
    spark: SparkSession, folder: str | None = None, missing: Sequence[str] | None = None
) -> Store:
    """Open the gzip CSV store in ``folder``. ``missing`` overrides the strings read as null."""
    file_format = (
        GZIP_CSV if missing is None else replace(GZIP_CSV, missing=tuple(missing))
    )
    return Store(spark, folder, file_format)


def import_star(
    store: Store, star: Star, source_dir: str, numbers: Sequence[str] = ()
) -> Snapshot:
    """Import the ``star`` tables found in ``source_dir``, preserving their IDs for later merges.

    Each table is a file or a directory of part files named ``<table>.csv.gz``. Header case and
    column order are ignored. The source directory is not modified.

    Args:
        numbers: the columns to cast to ``bigint`` in addition to the IDs.
    """
    directory = HadoopDirectory(store.spark, source_dir)
    columns_by_table = _declared_columns(star)
    found_tables = [table for table in star.tables if directory.has(f"{table}.csv.gz")]
    if not found_tables or (
        star.fact in found_tables and len(found_tables) < len(star.tables)
    ):
        raise FileNotFoundError(
            f"{source_dir} lacks {sorted(set(star.tables).difference(found_tables))}"
        )
    id_cols = [ID, *(dimension.foreign_key for dimension in star.dimensions)]

    def import_table(table: str) -> None:
        raw_df = DelimitedFileReader(
            store.spark, [f"{directory.path}/{table}.csv.gz"]
        ).read()
        projected_df = select_columns(raw_df, columns_by_table[table])
        transaction.replace(table, cast_to_bigint(projected_df, [*id_cols, *numbers]))

    with store.commit() as transaction:
        for table in (*star.tables, SOURCE_ROWS_TABLE, KEY_CHANGES_TABLE):
            transaction.drop(table)
        map_concurrently(store.spark, import_table, found_tables)
    return transaction


def _declared_columns(star: Star) -> dict[str, Sequence[str]]:
    dimension_columns = {
        dimension.name: (ID, *dimension.columns) for dimension in star.dimensions
    }
    return dimension_columns | {star.fact: star.fact_columns}


def reload_table(
    database: Database,
    table: str,
    paths: Sequence[str],
    schema: StructType,
    file_format: DelimitedText = DB_LOAD_FORMAT,
    key: Sequence[str] = (),
    by_position: bool = False,
) -> None:
    """Replace all rows of a database table with the contents of delimited files with headers.

    Args:
        schema: the names and types of the input fields, mapped to table columns by name.
        file_format: the delimiter, quote character and line ending.
        key: if given, deduplicate on these columns, keeping the row that sorts first by the rest.
        by_position: skip each file's header and map fields to ``schema`` by position. Otherwise
            the header and records must match ``schema``.
    """
    df = (file_format.read_by_position if by_position else file_format.read)(
        database.spark, paths, schema
    )
    database.replace_rows(table, first_per_key(df, key) if key else df)


def publish_star(
    export_dir: str, star: Star, database: Database, include_fact: bool = False
) -> None:
    """Load an existing export's dimensions into same-named database tables, replacing all rows.

    Only empty strings are read as null, since ``NA`` is a valid ballot name.
    """
    snapshot = open_export(
        database.spark, export_dir, missing=DB_LOAD_FORMAT.missing
    ).current()
    columns_by_table = _declared_columns(star)
    if not include_fact:
        del columns_by_table[star.fact]
    tables = {
        name: select_columns(snapshot.read(name), columns)
        for name, columns in columns_by_table.items()
    }
    map_concurrently(
        database.spark, lambda name: database.replace_rows(name, tables[name]), tables
    )
