"""Helpers for comparing results with expected rows or reference SQL and inspecting query plans."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from ballotstar.definitions import load_sql_definition

# Plan nodes that compare all pairs of rows, run a row-at-a-time Python UDF, or shuffle rows to a
# single partition without aggregating them first.
UNSCALABLE_NODES = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
)


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, selecting only ``columns`` if any are given."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(
    data_dir: str | Path, name: str, condition: str = "true"
) -> pd.DataFrame:
    """Run the SQL definition ``name`` and return the rows that satisfy ``condition``."""
    return run_sql(
        data_dir, f"{load_sql_definition(name)} WHERE {condition}"
    ).to_pandas()


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text; after ``collect``, this is the final adaptive plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable(result: DataFrame) -> None:
    """Assert that the physical plan has no node that fails to scale with more executors."""
    plan = get_physical_plan(result)
    assert not UNSCALABLE_NODES.search(plan), plan


@contextmanager
def watching_plans(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on every DataFrame written or checkpointed, since its lineage ends there."""
    original_init = DataFrameWriter.__init__
    original_checkpoint = ClassicDataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: inspect(df) or original_init(writer, df),
        )
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            lambda df: inspect(df) or original_checkpoint(df),
        )
        yield


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
