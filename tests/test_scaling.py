"""Tests for query plan properties that matter at scale: skew handling, pruning and scan reuse."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotstar import Dimension, Star
from ballotstar.model import RACE_BALLOT_KEY
from ballotstar.operators.dimensions import derive_fact
from ballotstar.operators.joins import join_on, choose_left_join, split_left_join
from ballotstar.plans.enrichment import enrich_votes_with_candidates
from ballotstar.plans.rollups import (
    rollup_votes_by_politics,
    aggregate_votes_to_level,
    aggregate_votes_to_levels,
)
from ballotstar.plans.scans import scan_votes
from ballotstar.plans.totals import candidate_vote_totals
from ballotstar.sources.tables import CANDIDATES, VOTES
from tests.builders import make_source_df, vote
from tests.checks import get_physical_plan

SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot_rows(spark, many_tasks, configure):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    configure(SKEW_SETTINGS)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    return spark.range(30_000).select(
        key.alias("key"), F.xxhash64("id").alias("amount")
    )


@pytest.mark.parametrize("hot_key", ["7", None])
def test_hot_natural_key_is_salted_across_partitions(
    spark, configure, many_tasks, hot_key
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(
        (F.col("id") % 1000).cast("string")
    )
    source_df = spark.range(30_000, numPartitions=16).select(key.alias("key"))
    dimension_df = spark.range(1000).withColumn("key", F.col("id").cast("string"))
    star = Star("facts", [Dimension("things", ["key"], "thing_id")], measures=["key"])

    fact_df = derive_fact(source_df, star, {"things": dimension_df}).select(
        "*", F.spark_partition_id()
    )
    rows = fact_df.collect()
    assert len(rows) == 30_000
    assert all(thing_id == (key and int(key)) for thing_id, key, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 5_000


def test_skew_join_applies_when_other_side_is_aggregated(hot_rows):
    joined_df = join_on(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skew_join_applies_to_right_side_of_left_join(spark, hot_rows):
    keys_df = spark.range(1001).select(F.col("id").cast("string").alias("key"))
    assert choose_left_join(keys_df, ["key"]) is join_on
    assert choose_left_join(hot_rows, ["key"]) is split_left_join
    joined_df = split_left_join(keys_df, hot_rows, ["key"])
    assert len(joined_df.collect()) == 30_001
    assert "skew=true" in get_physical_plan(joined_df)


def test_scan_votes_prunes_partitions_and_pushes_down_filters(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    votes_df = make_source_df(spark, VOTES, [vote()])
    votes_df.write.partitionBy("ano_eleicao", "codigo_cargo").parquet(
        f"{tmp_path}/votes.parquet"
    )
    plan = get_physical_plan(scan_votes(spark, str(tmp_path)))
    assert re.search(
        r"PartitionFilters: \[[^\]]*ano_eleicao#\d+ = 2014[^\]]*cargo#\d+ = 6", plan
    )
    assert "EqualTo(uf,DZ)" in plan and "EqualTo(num_turno,1)" in plan
    assert "EqualTo(uf,SP)" in get_physical_plan(
        scan_votes(spark, str(tmp_path), state="SP")
    )


def test_political_rollup_does_not_broadcast_listings(spark, rough_dir):
    totals_df = rollup_votes_by_politics(spark, rough_dir)
    assert totals_df.collect()
    assert "Broadcast" not in get_physical_plan(totals_df)


def test_candidate_vote_totals_prunes_geography_columns(spark, rough_dir):
    assert "cod_mun_tse" not in get_physical_plan(
        candidate_vote_totals(spark, rough_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        lambda votes_df, _: aggregate_votes_to_levels(
            votes_df, [0, 1, 2, 4, 5, 6, 7, 8]
        ),
        lambda votes_df, candidates_df: enrich_votes_with_candidates(
            votes_df, candidates_df, 7
        ),
        lambda votes_df, candidates_df: split_left_join(
            aggregate_votes_to_level(votes_df, 7),
            candidates_df,
            RACE_BALLOT_KEY,
            nulls_match=True,
        ),
    ],
)
def test_multi_branch_plans_scan_votes_once(spark, rough_dir, query):
    result_df = query(VOTES.read(spark, rough_dir), CANDIDATES.read(spark, rough_dir))
    result_df.collect()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*qtde_votos", get_physical_plan(result_df)
            )
        )
        == 1
    )
