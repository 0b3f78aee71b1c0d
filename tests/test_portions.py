"""Tests that wide vote rows are shuffled once, co-located by key, into size-bounded partitions."""

import re

import pytest

from ballotstar.model import VOTE_COUNT, FULL_NAME, YEAR, RegionalLevel
from ballotstar.operators.portions import Portions
from ballotstar.operators.relational import sum_by_other_columns
from ballotstar.plans.corrections import (
    CURRENT_COUNTS_TABLE,
    REPORTED_AT,
    merge_corrections,
)
from ballotstar.plans.enrichment import enrich_votes_with_candidates
from ballotstar.plans.rollups import aggregate_votes_to_levels
from ballotstar.plans.views import merged_vote_rows
from ballotstar.quality.forensics import check_last_digit_uniformity
from ballotstar.sources.store import PartitionLayout, Store
from ballotstar.sources.tables import CANDIDATES, VOTES
from tests.builders import candidate, make_source_df, make_df, vote, write_parquet_file
from tests.checks import get_physical_plan, collect_sorted, watching_plans


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("ballotstar.operators.portions.ROWS_PER_TASK", 100)


@pytest.fixture
def votes(spark, tmp_path):
    """Return 1,200 synthetic rows: 40 zones x 3 sections x 5 ballot numbers, each duplicated."""
    rows = [
        vote(zone=zone, section=section, ballot=ballot, count=20 + ballot)
        for zone in (None, *range(39))
        for section in range(3)
        for ballot in range(5)
    ]
    write_parquet_file(tmp_path / "votes.parquet", VOTES, rows * 2)
    return VOTES.read(spark, str(tmp_path))


def get_shuffles(df):
    """Return the keys and partition count of each distinct hash shuffle in the physical plan."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?), (\d+)\), [A-Z]", get_physical_plan(df)
    )
    return list(
        dict.fromkeys(
            (re.sub(r"#\d+L?", "", keys), int(num_partitions))
            for keys, num_partitions in matches
        )
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_pre_aggregated_before_shuffle_without_data_loss(spark, hot_key):
    rare_key_rows = [(key, 0, 1) for key in range(10, 60)]
    df = make_df(
        spark,
        "k int, j int, n int",
        rare_key_rows + [(hot_key, j % 3, 1) for j in range(600)],
    )
    partitioner = Portions.of(df, ["k"])
    sums_df = partitioner.reduce(
        df, lambda subset_df: sum_by_other_columns(subset_df, "n")
    )
    assert len(partitioner.crowded) == 1
    assert [keys for keys, _ in get_shuffles(sums_df)] == ["k", "k, j"]
    assert (
        collect_sorted(sums_df) == [(hot_key, j, 200) for j in range(3)] + rare_key_rows
    )


def test_regional_rollup_shuffles_votes_once_and_zone_totals_once(votes):
    totals_df = aggregate_votes_to_levels(votes)
    assert get_shuffles(totals_df) == [
        ("ano_eleicao, uf, cod_mun_tse, num_zona", 12),
        ("ano_eleicao, num_turno, sigla_ue, codigo_cargo, numero_candidato", 12),
    ]
    rows = totals_df.collect()
    assert get_physical_plan(totals_df).count("FileScan") == 1
    for level in RegionalLevel:
        assert (
            sum(row[VOTE_COUNT] for row in rows if row.regional_level == level)
            == 1200 * 22
        )


def test_merge_corrections_shuffles_once_and_splits_large_partition(
    spark, votes, tmp_path
):
    store = Store(spark, f"{tmp_path}/store")
    written_dfs = []
    with watching_plans(written_dfs.append):
        merge_corrections(store, votes, PartitionLayout({"year": YEAR}))
    assert [get_shuffles(df) for df in written_dfs if REPORTED_AT in df.columns] == [
        [("_piece", 12)]
    ]
    assert (
        len(list(tmp_path.glob(f"store/{CURRENT_COUNTS_TABLE}/*/year=2014/*.parquet")))
        > 5
    )
    assert collect_sorted(store.read(CURRENT_COUNTS_TABLE), VOTE_COUNT) == sorted(
        [(20 + n,) for n in range(5)] * 117
    )


def test_merged_vote_rows_are_partitioned_by_section(spark, votes, tmp_path):
    merged_df = merged_vote_rows(spark, str(tmp_path))
    assert get_shuffles(merged_df) == [
        ("ano_eleicao, cod_mun_tse, num_zona, num_secao", 12)
    ]
    assert collect_sorted(merged_df, VOTE_COUNT) == sorted(
        [(40 + 2 * n,) for n in range(5)] * 120
    )


@pytest.mark.parametrize(
    ("level", "place"), [(7, "uf, cod_mun_tse, num_zona"), (8, "uf, num_zona")]
)
def test_votes_are_aggregated_by_location_before_join(spark, votes, level, place):
    candidates_df = make_source_df(spark, CANDIDATES, [candidate(ballot=0, name="ANA")])
    joined_df = enrich_votes_with_candidates(votes, candidates_df, level)
    assert (f"ano_eleicao, {place}", 12) in get_shuffles(joined_df)
    assert not any("nome_micro" in keys for keys, _ in get_shuffles(joined_df))
    expected_per_zone = [
        (120, "ANA"),
        (126, None),
        (132, None),
        (138, None),
        (144, None),
    ]
    assert collect_sorted(joined_df, VOTE_COUNT, FULL_NAME) == [
        row for row in expected_per_zone for _ in range(40)
    ]


def test_observations_are_deduplicated_per_section(votes):
    result_df = check_last_digit_uniformity(votes)
    assert get_shuffles(result_df)[-1] == (
        "ano_eleicao, cod_mun_tse, num_zona, num_secao",
        12,
    )
    assert collect_sorted(result_df, "observations", "chi_square", "top_digit") == [
        (600, 600.0, 0)
    ]
