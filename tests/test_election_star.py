"""Tests for the election star schema and its joins, using a small hand-computed dataset."""

import csv

import pytest

from ballotstar.cli import main
from ballotstar.model import (
    BALLOT_NUMBER,
    VOTE_COUNT,
    FULL_NAME,
    ROUND,
    TAXPAYER_ID,
    ELECTORAL_UNIT,
    YEAR,
    list_election_slices,
)
from ballotstar.plans import incremental, warehouse
from ballotstar.plans.candidacy_star import (
    ELECTION_STAR,
    GENERAL_SLICES,
    StarDirectory,
    election_star,
    star_source,
)
from ballotstar.plans.enrichment import (
    enrich_candidates_with_coalitions,
    enrich_votes_with_candidates,
    enrich_votes_with_coalitions,
)
from ballotstar.plans.exchange import open_export
from ballotstar.plans.incremental import (
    ResumableBuild,
    add_election_year,
    load_elections,
    report_changed_totals,
    report_rekeyed_facts,
)
from ballotstar.plans.totals import compute_candidacy_totals
from ballotstar.sources.store import Store
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES
from tests.builders import candidate, make_source_df, ticket, vote, write_tables
from tests.checks import get_file_mtimes, collect_sorted

# All people and identifiers here are fictitious.
VOTE_ROWS = [
    vote(year=2010, count=70),
    vote(count=100),
    vote(count=20),
    vote(round=2, count=150),
    vote(ballot=92, count="x"),
    vote(ballot=95, count=9),
    vote(unit="RJ", count=40),
    vote(unit="RJ", ballot=92, count=30),
    vote(office=6, count=5),
]
ANA = {
    "taxpayer": "001",
    "voter": "000000000123",
    "name": "ANA LIMA SOUZA",
    "nickname": "ANA",
}
CANDIDATE_ROWS = [
    candidate(year=2010, taxpayer="001", voter=123, name="ANA LIMA", nickname="ANINHA"),
    candidate(**ANA, descricao_cargo="the candidate's own"),
    candidate(**ANA, round=2),
    candidate(
        ballot=92,
        party=92,
        taxpayer="002",
        voter=45,
        name="BRUNO REIS",
        nickname="BRUNO",
    ),
    candidate(unit="RJ", taxpayer="003", voter=None, name="CAIO DIAS"),
    candidate(
        unit="RJ", ballot=92, party=92, taxpayer="004", voter=678, email_candidato=None
    ),
]
TICKET_ROWS = [ticket(), ticket(round=2), ticket(office=6)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    table_rows = (
        (VOTES, VOTE_ROWS),
        (CANDIDATES, CANDIDATE_ROWS),
        (COALITIONS, TICKET_ROWS),
    )
    return write_tables(tmp_path_factory.mktemp("worked"), *table_rows)


def assert_matches_expected_star(star):
    expected_totals = [
        (1, "2010", "001", "1", 70, "SP"),
        (2, "2014", "001", "1", 120, "SP"),
        (3, "2014", "001", "2", 150, "SP"),
        (4, "2014", "002", "1", 0, "SP"),
        (5, "2014", "003", "1", 40, "RJ"),
    ]
    assert collect_sorted(star.read("dim_votacao")) == expected_totals
    candidacies = collect_sorted(
        star.read("dim_info_ano"), "id", YEAR, TAXPAYER_ID, ROUND, ELECTORAL_UNIT
    )
    assert candidacies == [(*row[:4], row[5]) for row in expected_totals]
    assert collect_sorted(star.read("dim_candidato")) == [
        (1, "BRUNO REIS", "BRUNO", "000000000045"),
        (2, "ANA LIMA SOUZA", "ANINHA", "000000000123"),
    ]
    facts = collect_sorted(star.read("fact_candidatos"))
    assert facts == [(1, 2, 1), (2, 2, 2), (3, 2, 3), (4, 1, 4), (5, None, 5)]


def test_enrichment_joins_keep_unmatched_rows_and_respect_office(spark, data_dir):
    votes, candidates, coalitions = (
        t.read(spark, data_dir) for t in (VOTES, CANDIDATES, COALITIONS)
    )

    def get_join_stats(joined_df, added_column):
        return (
            len(joined_df.columns),
            joined_df.count(),
            joined_df.dropna(subset=added_column).count(),
        )

    enriched_df = enrich_votes_with_candidates(votes, candidates)
    assert get_join_stats(enriched_df, FULL_NAME) == (44, 8, 6)
    assert collect_sorted(enriched_df.select("descricao_cargo").distinct()) == [("-",)]
    assert get_join_stats(
        enrich_votes_with_coalitions(votes, coalitions), "sigla_coligacao"
    ) == (16, 8, 3)
    assert get_join_stats(
        enrich_candidates_with_coalitions(candidates, coalitions), "sigla_coligacao"
    ) == (47, 8, 4)
    slice_df = enrich_votes_with_coalitions(
        votes, coalitions, level=2, year=2014, office=6
    )
    assert collect_sorted(slice_df, BALLOT_NUMBER, VOTE_COUNT, "sigla_coligacao") == [
        ("91", 5, "-")
    ]


def test_keep_nulls_preserves_vote_total(spark, data_dir):
    votes = VOTES.read(spark, data_dir)
    candidates = CANDIDATES.read(spark, data_dir)
    totals = compute_candidacy_totals(votes, candidates, keep_nulls=True)
    assert sum(row.total_votacao for row in totals.collect()) == 424


def test_rebuilt_star_matches_across_store_export_and_catalog(
    spark, data_dir, tmp_path, capsys
):
    election_star(spark, data_dir, str(tmp_path))
    main(["build-star", "--input", data_dir, "--output", str(tmp_path)])
    printed_tables = [
        line.split("\t")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_tables == sorted(ELECTION_STAR.tables)
    star_dir = StarDirectory(spark, str(tmp_path))
    assert_matches_expected_star(star_dir.store)
    assert_matches_expected_star(open_export(spark, star_dir.export_dir))

    main(["audit", str(tmp_path)])
    main(["publish", str(tmp_path), "--database", "worked"])
    assert len(spark.catalog.listTables("worked")) == 3
    main(["publish", str(tmp_path), "--database", "worked", "--with-fact"])
    for table in ELECTION_STAR.tables:
        assert collect_sorted(spark.table(f"worked.{table}")) == collect_sorted(
            star_dir.store.read(table)
        )


def fail(*_):
    raise InterruptedError


def test_add_election_year_is_atomic_and_idempotent(spark, data_dir, monkeypatch):
    store = Store(spark)
    add_election_year(store, data_dir, 2014)
    before = {
        table: collect_sorted(store.read(table)) for table in ELECTION_STAR.tables
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "derive_fact", fail)
        add_election_year(store, data_dir, 2010)
    assert {
        table: collect_sorted(store.read(table)) for table in ELECTION_STAR.tables
    } == before

    for _ in range(2):
        assert_matches_expected_star(add_election_year(store, data_dir, 2010))
    with pytest.raises(ValueError):
        add_election_year(store, data_dir, 2012)


def test_reloading_year_removes_stale_totals_names_and_candidacies(spark, data_dir):
    store = Store(spark)
    before = warehouse.store_star(store, ELECTION_STAR, star_source(spark, data_dir))
    recounted_votes = make_source_df(
        spark, VOTES, [vote(count=100), vote(ballot=92, count=7), vote(year=2010)]
    )
    corrected_candidates = make_source_df(
        spark, CANDIDATES, [candidate(**{**ANA, "name": "ANA"})]
    )
    for _ in range(2):
        after = load_elections(store, [2014], recounted_votes, corrected_candidates)
        assert collect_sorted(report_changed_totals(before, after)) == [
            (1, 1, 1, "2010", "001", "ANA LIMA", "ANINHA", 70, 70),
            (2, 1, 2, "2014", "001", "ANA LIMA", "ANINHA", 100, 120),
        ]
    assert [after.read(table).count() for table in ELECTION_STAR.tables] == [2, 1, 2, 2]
    assert ("dim_candidato", 1, 2) in collect_sorted(
        after.read(warehouse.KEY_CHANGES_TABLE)
    )


def test_legacy_gzip_csv_star_can_be_imported_and_extended(spark, data_dir, tmp_path):
    star = warehouse.store_star(
        Store(spark), ELECTION_STAR, star_source(spark, data_dir)
    )
    legacy_dir = tmp_path / "old"
    output_dir = f"{tmp_path}/star"
    legacy_dir.mkdir()
    for table in ELECTION_STAR.tables:
        table_pdf = star.read(table).toPandas().rename(columns=str.upper)
        table_pdf.to_csv(
            legacy_dir / f"{table}.csv.gz", index=False, quoting=csv.QUOTE_NONNUMERIC
        )
    legacy_mtimes = get_file_mtimes(legacy_dir)
    main(["adopt", str(legacy_dir), "--output", output_dir])
    star_dir = StarDirectory(spark, output_dir)
    assert_matches_expected_star(star_dir.store)

    mayoral_race = {"year": 2012, "office": 11}
    new_batch = (VOTES, [vote(**mayoral_race, count=9)]), (
        CANDIDATES,
        [candidate(**mayoral_race, voter=45, name="Z")],
    )
    main(
        [
            "add-year",
            "2012",
            "--input",
            write_tables(tmp_path, *new_batch),
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted(report_rekeyed_facts(star_dir.store.current())) == [
        (1, 2, 1, "2010", "3", "ANA LIMA SOUZA", 70, 1),
        (2, 1, 2, "2012", "11", "Z", 9, None),
        (3, 2, 3, "2014", "3", "ANA LIMA SOUZA", 120, 2),
        (4, 2, 4, "2014", "3", "ANA LIMA SOUZA", 150, 3),
        (5, 1, 5, "2014", "3", "Z", 0, 4),
        (6, None, 6, "2014", "3", None, 40, 5),
    ]
    assert (
        open_export(spark, star_dir.export_dir).read("dim_votacao").columns[0] == "ID"
    )
    assert get_file_mtimes(legacy_dir) == legacy_mtimes


def test_failed_build_resumes_without_recomputing_slices(
    spark, data_dir, tmp_path, monkeypatch
):
    computed_slices = []

    def write_then_fail(draft, table, rows):
        draft.replace(table, rows, partitions=())
        raise InterruptedError

    def spy_star_source(spark, data_dir, slices):
        computed_slices.extend(slices)
        return star_source(spark, data_dir, slices)

    def make_build():
        return ResumableBuild(spark, data_dir, str(tmp_path))

    make_build().total_slices(list_election_slices([1]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("ballotstar.sources.store.Draft.append", write_then_fail)
        make_build().finish()

    monkeypatch.setattr(incremental, "star_source", spy_star_source)
    assert_matches_expected_star(make_build().finish())
    assert computed_slices == [
        election_slice
        for election_slice in GENERAL_SLICES
        if election_slice.office != "1"
    ]

    command = [
        "build-star",
        "--resumable",
        "--input",
        data_dir,
        "--output",
        str(tmp_path),
    ]
    main(command)
    mtimes_after_build = get_file_mtimes(tmp_path)
    main(command)
    assert get_file_mtimes(tmp_path) == mtimes_after_build
