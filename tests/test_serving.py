"""Tests for source table queries, rollups and the CLI that serves them."""

import pytest
from pyspark.sql.types import StructType

from ballotstar.cli import main
from ballotstar.model import (
    BALLOT_NUMBER,
    VOTE_COUNT,
    STATE,
    PoliticalLevel,
    RegionalLevel,
)
from ballotstar.plans.rollups import (
    aggregate_votes_to_level,
    aggregate_votes_to_levels,
    aggregate_votes_by_political_level,
)
from ballotstar.plans.scans import query_listings, query_votes
from ballotstar.queries import all_queries
from ballotstar.sources.formats import GZIP_CSV
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES
from tests.builders import candidate, make_source_df, ticket, vote, write_tables
from tests.checks import collect_sorted

VOTE_ROWS = [
    vote(uf="A", town=1, zone=1, count=10),
    vote(uf="A", town=2, zone=1, count="1e1"),
    vote(uf="B", town=3, zone=1, count=5),
    vote(uf=None, town=None, zone=None, count=-1),
    vote(uf="A", year=2010, count=100),
]


@pytest.fixture
def votes(spark):
    return make_source_df(spark, VOTES, VOTE_ROWS)


def test_state_filter_is_applied_before_national_aggregation(votes):
    assert collect_sorted(query_votes(votes, 2014, 3, state="A"), VOTE_COUNT) == [(20,)]
    filters = {"UF": "B"}
    assert collect_sorted(query_votes(votes, 2014, 3, filters=filters), VOTE_COUNT) == [
        (5,)
    ]
    assert filters == {"UF": "B"}


def test_count_filter_and_column_selection_are_applied_after_aggregation(votes):
    assert collect_sorted(
        query_votes(votes, 2014, level=2, filters={VOTE_COUNT: 20}), STATE
    ) == [("A",)]
    municipalities_df = query_votes(
        votes, 2014, level=6, state="A", columns=[STATE, VOTE_COUNT]
    )
    assert collect_sorted(municipalities_df) == [("A", 10), ("A", 10)]


@pytest.mark.parametrize("part", [{"office": 2}, {"office": "03"}, {"level": 3}])
def test_rejects_unknown_office_or_level(votes, part):
    with pytest.raises(ValueError):
        query_votes(votes, **part)


def test_query_listings_filters_by_state_of_race(spark):
    candidates_df = make_source_df(
        spark, CANDIDATES, [candidate(sigla_uf="A", ballot=1), candidate(sigla_uf="B")]
    )
    assert collect_sorted(
        query_listings(candidates_df, 2014, 3, state="A"), BALLOT_NUMBER
    ) == [("1",)]
    with pytest.raises(ValueError):
        query_listings(candidates_df, office=4)


@pytest.mark.parametrize("levels", [[0], [7], [2, 8], [6, 9]])
def test_multi_level_rollup_matches_single_level_rollups(votes, levels):
    rollup_df = aggregate_votes_to_levels(votes, levels)
    assert collect_sorted(rollup_df.select("regional_level").distinct()) == [
        (level,) for level in levels
    ]
    for level in levels:
        columns = [*RegionalLevel(level).group_columns, VOTE_COUNT]
        level_df = rollup_df.filter(rollup_df.regional_level == level)
        assert collect_sorted(level_df, *columns) == collect_sorted(
            aggregate_votes_to_level(votes, level)
        )


def test_duplicate_listings_do_not_inflate_party_votes(spark):
    vote_rows = [
        vote(ballot=9101, count=10),
        vote(ballot=91, count=3),
        vote(ballot=95, count=2),
    ]
    totals_df = aggregate_votes_by_political_level(
        make_source_df(spark, VOTES, vote_rows),
        make_source_df(spark, CANDIDATES, [candidate(ballot=9101)] * 2),
        make_source_df(spark, COALITIONS, [ticket(coalition=9), ticket(coalition=10)]),
        levels=[PoliticalLevel.COALITION],
    )
    assert collect_sorted(totals_df, "political_level", "group_code", VOTE_COUNT) == [
        (3, None, 2),
        (3, "9", 13),
    ]


def test_cli_writes_request_result_as_csv(spark, tmp_path):
    data_dir = write_tables(tmp_path, (VOTES, VOTE_ROWS))
    main(
        ["request", "votes", "--input", data_dir, "--year", "2014", "--level", "8"]
        + ["--filter", "num_zona=1", "--columns", STATE, VOTE_COUNT]
        + ["--output", f"{tmp_path}/out", "--format", "csv"]
    )
    schema = StructType.fromDDL(f"{STATE} string, {VOTE_COUNT} string")
    assert collect_sorted(GZIP_CSV.read(spark, [f"{tmp_path}/out"], schema)) == [
        ("A", "20"),
        ("B", "5"),
    ]


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )

    data_dir = write_tables(tmp_path, (VOTES, VOTE_ROWS))
    main(
        [
            "run",
            "quarantine_bad_votes",
            "--input",
            data_dir,
            "--store",
            f"{tmp_path}/kept",
        ]
    )
    assert "null_key" in capsys.readouterr().out
    main(["locate", f"{tmp_path}/kept"])
    assert "sound_votes" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "scan_votes", "--input", data_dir, "--store", f"{tmp_path}/kept"])
