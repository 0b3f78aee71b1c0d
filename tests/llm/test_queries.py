"""Test the built-in queries against their reference SQL, and each stage of the pipeline."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ballotstar.definitions import load_sql_definition
from ballotstar.llm import queries
from ballotstar.llm.execution import stage
from tests.checks import (
    assert_same_table,
    assert_scalable,
    get_physical_plan,
    collect_sorted,
    run_sql,
    watching_plans,
)
from tests.llm.corpora import documents, make_edge_case_rows

QUERIES_WITHOUT_PYTHON_UDFS = ("quality_verdicts", "deduplicated_lines")
QUERIES_WITH_REFERENCE_SQL = (
    *QUERIES_WITHOUT_PYTHON_UDFS,
    "substring_removals",
    "near_duplicate_groups",
    "nearest_embeddings",
)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_root, name):
    def check_plan(df):
        assert_scalable(df)
        if name in QUERIES_WITHOUT_PYTHON_UDFS:
            assert not any(
                node in get_physical_plan(df) for node in ("Python", "Pandas", "Arrow")
            )

    data_dir = data_root / "sf0.001"
    with watching_plans(check_plan):
        result_df = stage(getattr(queries, name)(spark, str(data_dir)))
    assert_same_table(result_df, run_sql(data_dir, load_sql_definition(name)))


def test_each_stage_processes_previous_stage_output(spark, data_root, tmp_path):
    def run_reference_query(name: str, docs: pa.Table) -> list[dict]:
        pq.write_table(docs, tmp_path / "documents.parquet")
        return run_sql(tmp_path, load_sql_definition(name)).to_pylist()

    def get_texts_by_id(docs: pa.Table) -> dict:
        return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))

    data_dir = str(data_root / "sf0.01")
    dfs = [queries.read_table(spark, data_dir)]
    for _, step in corpus_pipeline.STAGES:
        dfs.append(stage(step(spark, dfs[-1], data_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, filtered, line_deduped, doc_deduped, mixed, segments = (
        df.toArrow() for df in dfs
    )

    assert set(get_texts_by_id(filtered)) == {
        r["doc_id"] for r in run_reference_query("quality_verdicts", raw) if r["kept"]
    }
    line_dedup_rows = run_reference_query("deduplicated_lines", filtered)
    assert get_texts_by_id(line_deduped) == {
        row["doc_id"]: row["text"] for row in line_dedup_rows if row["text"].strip()
    }
    assert line_deduped["n_chars"].to_pylist() == [
        len(text) for text in line_deduped["text"].to_pylist()
    ]
    groups = run_reference_query("near_duplicate_groups", line_deduped)
    assert set(get_texts_by_id(doc_deduped)) == {
        row["doc_id"] for row in groups if row["kept"]
    }
    assert len(raw) > len(filtered) > len(line_deduped) > len(doc_deduped)
    copy_counts = Counter(mixed["doc_id"].to_pylist())
    assert (
        get_texts_by_id(mixed).items() < get_texts_by_id(doc_deduped).items()
        and max(copy_counts.values()) == 3
    )
    segments = segments.to_pylist()
    assert (
        Counter(segment["doc_id"] for segment in segments if segment["start"] == 0)
        == copy_counts
    )
    assert all(
        segment["ids_crc32"] == zlib.crc32(segment["ids"]) for segment in segments
    )


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, name, step
):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result_df = step(spark, docs_df, "")
    if name == "packing":
        assert collect_sorted(result_df.where("start = 0"), "doc_id") == collect_sorted(
            docs_df, "doc_id"
        )
    else:
        expected_df = (
            docs_df.where("n_chars > 100") if name == "quality_rules" else docs_df
        )
        assert result_df.dtypes == docs_df.dtypes and collect_sorted(
            result_df
        ) == collect_sorted(expected_df)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
