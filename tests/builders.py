"""Builders for small test input tables. All people, identifiers and votes are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballotstar import model
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES, SourceTable

COLUMN_ALIASES = {
    "year": model.YEAR,
    "round": model.ROUND,
    "unit": model.ELECTORAL_UNIT,
    "office": model.OFFICE,
    "ballot": model.BALLOT_NUMBER,
    "count": model.VOTE_COUNT,
    "town": model.MUNICIPALITY,
    "zone": model.ZONE,
    "section": "num_secao",
    "party": model.PARTY,
    "coalition": model.COALITION,
    "voter": model.VOTER_ID,
    "taxpayer": model.TAXPAYER_ID,
    "name": model.FULL_NAME,
    "nickname": model.BALLOT_NAME,
    "born": model.BIRTH_DATE,
    "outcome": model.OUTCOME,
    "date": "data_geracao",
    "time": "hora_geracao",
}
DEFAULTS = {
    model.YEAR: "2014",
    model.ROUND: "1",
    model.ELECTORAL_UNIT: "SP",
    model.OFFICE: "3",
    model.BALLOT_NUMBER: "91",
    model.PARTY: "91",
    model.VOTE_COUNT: "1",
    "data_geracao": "05/10/2014",
    "hora_geracao": "18:00:00",
}


def _row(table: SourceTable, values: dict) -> dict:
    row = {column: DEFAULTS.get(column, "-") for column in table.schema.names}
    for name, value in values.items():
        column = COLUMN_ALIASES.get(name, name)
        assert column in row, f"{table.name} has no column {column}"
        row[column] = None if value is None else str(value)
    return row


def vote(**values) -> dict:
    return _row(VOTES, values)


def candidate(**values) -> dict:
    return _row(CANDIDATES, values)


def ticket(**values) -> dict:
    return _row(COALITIONS, values)


def person(
    member_id: int, full_name: str | None, ballot_name: str | None, voter_id: str | None
) -> dict:
    columns = ("id", model.FULL_NAME, model.BALLOT_NAME, model.VOTER_ID)
    return dict(zip(columns, (member_id, full_name, ballot_name, voter_id)))


def make_response(
    extract_id: int, body: str | None, area="a", minute=0, source="votos", year="2014"
):
    return {
        "extract_id": extract_id,
        "source_name": source,
        "ano": year,
        "cargo": "3",
        "area": area,
        "fetched_at": datetime(2018, 3, 1, tzinfo=UTC) + timedelta(minutes=minute),
        "body": body,
    }


def make_source_df(
    spark: SparkSession, table: SourceTable, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of ``table``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def write_parquet_file(path: Path, table: SourceTable, rows: list[dict]) -> None:
    """Write ``rows`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(data_dir: Path, *tables: tuple[SourceTable, list[dict]]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for table, rows in tables:
        write_parquet_file(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)
