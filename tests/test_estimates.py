"""Tests that sketches stay within their error bounds in both exact and estimation modes."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ballotstar.analytics import estimates
from ballotstar.model import (
    VOTE_COUNT,
    MUNICIPALITY,
    OFFICE,
    PARTY,
    RACE_BALLOT_KEY,
    ROUND,
    SECTION,
    STATE,
    VOTER_ID,
    YEAR,
)
from tests.builders import vote
from tests.checks import run_reference_sql, collect_sorted


def approx_estimate(expected, scale=None):
    return pytest.approx(expected, abs=max(1, 0.04 * (scale or expected)))


def test_distinct_people_are_counted_once_per_grouping_set(spark, rough_dir):
    members = run_reference_sql(
        rough_dir, "identified_candidates", f"{PARTY} IS NOT NULL"
    )
    expected = {}
    for year, party, person in members[[YEAR, PARTY, "person"]].to_numpy():
        for group_key in ((year, party), (year, None), (None, party), (None, None)):
            expected.setdefault(group_key, set()).add(person)
    actual = estimates.approx_distinct_people(spark, rough_dir).collect()
    assert {(year, party): people for year, party, people in actual} == {
        group_key: approx_estimate(len(people))
        for group_key, people in expected.items()
    }


def test_overlap_is_computed_for_every_party_pair(spark, rough_dir):
    people_by_party = (
        run_reference_sql(rough_dir, "identified_candidates")
        .groupby(PARTY)["person"]
        .agg(set)
    )
    assert collect_sorted(estimates.approx_party_overlap(spark, rough_dir)) == [
        (
            a,
            b,
            len(people_by_party[a] | people_by_party[b]),
            len(people_by_party[a] & people_by_party[b]),
        )
        for a, b in combinations(people_by_party.index, 2)
    ]


def test_large_party_sketches_stay_within_error_bounds(spark):
    def make_members_df(party, start, end):
        return spark.range(start, end).select(
            F.lit("2014").alias(YEAR),
            F.lit(party).alias(PARTY),
            F.col("id").cast("string").alias(VOTER_ID),
        )

    candidates = make_members_df("11", 1, 200_001).union(
        make_members_df("12", 150_001, 300_001)
    )
    totals = estimates.estimate_distinct_people(
        estimates.build_people_sketches(candidates)
    ).filter(F.isnull(YEAR))
    assert collect_sorted(totals, PARTY, "people") == [
        (None, approx_estimate(300_000)),
        ("11", approx_estimate(200_000)),
        ("12", approx_estimate(150_000)),
    ]
    overlap = collect_sorted(estimates.estimate_party_overlap(candidates))
    assert overlap == [
        ("11", "12", approx_estimate(300_000), approx_estimate(50_000, scale=300_000))
    ]


def test_reach_counts_distinct_sections_and_municipalities(spark, rough_dir):
    valid_votes = run_reference_sql(rough_dir, "valid_votes").dropna(
        subset=[*RACE_BALLOT_KEY, *SECTION]
    )
    assert collect_sorted(estimates.approx_section_reach(spark, rough_dir)) == [
        (
            *ballot_key,
            ballot_votes["n"].sum(),
            approx_estimate(len(ballot_votes.drop_duplicates(list(SECTION)))),
            approx_estimate(ballot_votes[MUNICIPALITY].nunique()),
        )
        for ballot_key, ballot_votes in valid_votes.groupby(list(RACE_BALLOT_KEY))
    ]


def test_turnout_quantiles_are_observed_values_within_rank_error(spark, rough_dir):
    group_columns = [YEAR, ROUND, OFFICE, STATE]
    counted_votes = run_reference_sql(rough_dir, "counted_votes", "n > 0")
    turnouts = dict(
        list(
            counted_votes.groupby([*group_columns, *SECTION])["n"]
            .sum()
            .groupby(group_columns)
        )
    )
    actual = estimates.approx_turnout_quantiles(spark, rough_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(turnouts)
    for row in actual:
        values = turnouts[row[:4]]
        assert (row.sections, row.max_turnout) == (len(values), values.max())
        for name, fraction in estimates.TURNOUT_QUANTILES.items():
            assert row[name] in set(values)
            assert (values < row[name]).mean() <= fraction + 0.005
            assert (values <= row[name]).mean() >= fraction - 0.005


def test_reach_and_quantiles_stay_within_error_bounds_for_100k_sections(spark):
    row_id = F.col("id")
    overrides = {"num_secao": row_id, MUNICIPALITY: row_id % 30_000, VOTE_COUNT: row_id}
    votes = spark.range(1, 100_001).select(
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in (vote() | overrides).items()
        )
    )
    reach = estimates.estimate_ballot_reach(votes).first()
    assert (reach.sections, reach.municipalities) == (
        approx_estimate(100_000),
        approx_estimate(30_000),
    )
    quantiles = estimates.estimate_turnout_quantiles(votes).first()
    for name, fraction in estimates.TURNOUT_QUANTILES.items():
        assert quantiles[name] == pytest.approx(fraction * 100_000, abs=500)
