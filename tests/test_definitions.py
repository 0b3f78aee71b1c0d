"""Test that every query with reference SQL matches it exactly, including on edge-case rows."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from ballotstar.definitions import load_sql_definition, find_definition_files
from ballotstar.queries import all_queries
from ballotstar.sources.scratch import checkpoint, stage
from tests.checks import assert_same_table, assert_scalable, run_sql, watching_plans

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in find_definition_files()
]


def compare_with_statement(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(result_df)
    expected = run_sql(data_dir, load_sql_definition(name))
    assert expected.num_rows > 0
    assert_same_table(result_df, expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    """Run the selected comparisons concurrently, since each mostly waits on Spark planning."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    with watching_plans(assert_scalable):
        yield {
            name: pool.submit(compare_with_statement, spark, rough_dir, name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("keep", [stage, checkpoint])
def test_unscalable_plan_is_detected_when_materialized(spark, keep):
    df = spark.range(4, numPartitions=2)
    for unscalable_df in (df.crossJoin(df.toDF("other")), df.repartition(1)):
        with watching_plans(assert_scalable), pytest.raises(AssertionError):
            keep(unscalable_df)


def test_sql_definition_prepends_dependencies_as_ctes():
    cte_names = re.findall(
        r"^(?:WITH )?(\w+) AS \($", load_sql_definition("valid_votes"), re.MULTILINE
    )
    assert cte_names == ["counted_votes", "valid_votes"]
