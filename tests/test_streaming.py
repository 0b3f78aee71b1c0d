"""Tests for the streaming jobs, including restarts between micro-batches."""

from dataclasses import replace
from itertools import count

import pyarrow.dataset
import pytest
from pyspark.errors import StreamingQueryException

from ballotstar.cli import main
from ballotstar.model import (
    BALLOT_NUMBER,
    COALITION,
    VOTE_COUNT,
    RACE_KEY,
    STATE,
    TAXPAYER_ID,
    ELECTORAL_UNIT,
)
from ballotstar.plans.extracts import summarize_vote_requests
from ballotstar.sources.store import Snapshot, Store
from ballotstar.sources.tables import (
    CANDIDATES,
    COALITIONS,
    EXTRACTS,
    STORED_PEOPLE,
    VOTES,
)
from ballotstar.streaming.job import STATE_STORE_SETTINGS
from ballotstar.streaming.landing import (
    VoteDeduplicationJob,
    ExtractIngestionJob,
    PersonDimensionJob,
)
from ballotstar.streaming.leaders import RaceLeadersJob
from ballotstar.streaming.matching import VoteCandidateJoinJob
from ballotstar.streaming.running import RunningTable
from ballotstar.streaming.totals import (
    CoalitionTotalsJob,
    HourlyProgressJob,
    VoteTotalsJob,
)
from tests.builders import (
    candidate,
    make_source_df,
    person,
    make_response,
    make_df,
    ticket,
    vote,
    write_parquet_file,
)
from tests.checks import collect_sorted


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes one file per table, runs a job until caught up, and returns its result."""
    file_ids = count()

    def write_and_run(job, *inputs):
        for table, rows in inputs:
            write_parquet_file(
                tmp_path / table.name / f"{next(file_ids)}.parquet", table, rows
            )
        streams = [
            table.stream(spark, str(tmp_path / table.name)) for table, _ in inputs
        ]
        job.start(*streams).awaitTermination()
        return job.result()

    return write_and_run


@pytest.mark.parametrize("crash_after_commit", [False, True])
def test_exactly_once_after_crash_before_or_after_commit(
    spark, feed, output_dir, crash_after_commit
):
    class CrashingJob(VoteTotalsJob):
        def commit_batch(self, batch_df, batch_id):
            if crash_after_commit:
                super().commit_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        feed(
            CrashingJob(spark, output_dir),
            (VOTES, [vote(count=5), vote(ballot=None, count="x")]),
        )
    totals_df = feed(VoteTotalsJob(spark, output_dir), (VOTES, [vote(count="2.0")]))
    assert collect_sorted(totals_df.drop(*RACE_KEY)) == [
        (None, 1, 1, 0),
        ("91", 2, 0, 7),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_commit_batch_is_idempotent(spark, output_dir):
    coalitions_df = make_source_df(spark, COALITIONS, [ticket(coalition=7)])
    job = CoalitionTotalsJob(spark, output_dir, coalitions_df)
    batch_df = job.prepare(make_source_df(spark, VOTES, [vote(count=5)]))
    for batch_id in (0, 0, 1):
        job.commit_batch(batch_df, batch_id)
    assert collect_sorted(job.result(), "votes") == [(10,)]


def test_duplicate_tickets_do_not_inflate_coalition_totals(spark, feed, output_dir):
    rows = [ticket(coalition=7), ticket(coalition=10), ticket(party=92, coalition=7)]
    job = CoalitionTotalsJob(spark, output_dir, make_source_df(spark, COALITIONS, rows))
    feed(job, (VOTES, [vote(count=5), vote(ballot=9201, count=2), vote(ballot=95)]))
    totals_df = feed(
        job, (VOTES, [vote(ballot=9101), vote(count=-3), vote(ballot=93, uf=None)])
    )
    assert collect_sorted(totals_df, STATE, COALITION, "votes", "two_digit_votes") == [
        (None, None, 1, 1),
        ("-", "7", 8, 5),
    ]


def test_late_row_updates_hourly_window_and_counts_section_once(
    spark, feed, output_dir
):
    job = HourlyProgressJob(spark, output_dir)
    feed(job, (VOTES, [vote(section=1), vote(date="19/10/2014", time="00:30:00")]))
    late_rows = [
        vote(section=1, time="18:59:59"),
        vote(section=2),
        vote(section=None),
        vote(time=None),
    ]
    assert collect_sorted(
        feed(job, (VOTES, late_rows)), "hour_start", "vote_rows", "sections", "votes"
    ) == [
        ("2014-10-05 18:00:00", 4, 2, 4),
        ("2014-10-19 00:00:00", 1, 1, 1),
    ]


def test_redelivered_rows_are_deduplicated(spark, feed, output_dir):
    rows = [
        vote(count=12),
        vote(count="012"),
        vote(date=None),
        vote(year="", office="a/b"),
    ]
    feed(VoteDeduplicationJob(spark, output_dir), (VOTES, rows[:3] * 2))
    deduplicated_df = feed(VoteDeduplicationJob(spark, output_dir), (VOTES, rows))
    assert collect_sorted(deduplicated_df) == collect_sorted(
        make_source_df(spark, VOTES, rows)
    )


def test_deduplication_keeps_one_state_row_per_report(spark, tmp_path, output_dir):
    report_rows = [vote(ballot=n, count=n) for n in range(30)]
    edge_case_rows = [
        vote(ballot=b, count=c) for b in (None, "", 1) for c in (None, "", "01")
    ]
    batches = (
        report_rows[:20] * 2 + edge_case_rows[:2],
        report_rows[10:] + edge_case_rows,
        edge_case_rows + report_rows,
    )
    for batch_id, batch in enumerate(batches):
        write_parquet_file(tmp_path / "votes" / f"{batch_id}.parquet", VOTES, batch)
    job = VoteDeduplicationJob(spark, output_dir)
    query = job.start(VOTES.stream(spark, f"{tmp_path}/votes", 1))
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [1] * 3
    assert collect_sorted(job.result()) == collect_sorted(
        make_source_df(spark, VOTES, report_rows + edge_case_rows)
    )


def test_newer_recount_changes_leader_and_stale_recount_is_ignored(
    spark, feed, output_dir
):
    def update_standings(*rows):
        leaders_df = feed(RaceLeadersJob(spark, output_dir), (VOTES, list(rows)))
        return collect_sorted(leaders_df.drop(*RACE_KEY))

    uncontested_race = (1, "91", 0, None, None)
    initial_rows = (
        vote(count=10),
        vote(ballot=92, count=6),
        vote(unit="RJ", count=-4),
        vote(ballot=95),
    )
    assert update_standings(*initial_rows) == [uncontested_race, (1, "91", 10, "92", 6)]
    recount_rows = (
        vote(count=3, time="20:00:00"),
        vote(ballot=90),
        vote(section=2, count=2),
    )
    assert update_standings(*recount_rows) == [uncontested_race, (2, "92", 6, "91", 5)]
    assert update_standings(*initial_rows, vote(count=99, time="19:00:00")) == [
        uncontested_race,
        (2, "92", 6, "91", 5),
    ]


@pytest.mark.parametrize(
    "job_class", [VoteDeduplicationJob, HourlyProgressJob, RaceLeadersJob]
)
def test_stored_rows_read_per_batch_stay_bounded(
    spark, tmp_path, output_dir, configure, monkeypatch, job_class
):
    rows_read, original_read = [0] * 10, Snapshot.read

    def counting_read(snapshot, table, partitions=None):
        for path in snapshot.paths(table, partitions):
            rows_read[snapshot.number - 1] += pyarrow.dataset.dataset(path).count_rows()
        return original_read(snapshot, table, partitions)

    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(Snapshot, "read", counting_read)
    for batch_id in range(10):
        section_rows = [vote(zone=batch_id, section=n) for n in range(20)]
        write_parquet_file(
            tmp_path / "votes" / f"{batch_id}.parquet", VOTES, section_rows
        )
    query = job_class(spark, output_dir).start(
        VOTES.stream(spark, f"{tmp_path}/votes", 1)
    )
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [20] * 10
    assert max(rows_read) == rows_read[1] <= 2


def test_votes_join_candidates_regardless_of_arrival_order(spark, feed, output_dir):
    def run_join(vote_rows, candidate_rows):
        job = VoteCandidateJoinJob(spark, output_dir)
        joined_df = feed(job, (VOTES, vote_rows), (CANDIDATES, candidate_rows))
        return collect_sorted(
            joined_df, ELECTORAL_UNIT, BALLOT_NUMBER, TAXPAYER_ID, "pairs", "votes"
        )

    assert (
        run_join([vote(count=5), vote(ballot=95)], [candidate(unit=None, taxpayer=2)])
        == []
    )
    assert run_join(
        [vote(count=1), vote(unit=None, count="x")], [candidate(taxpayer=1)] * 2
    ) == [
        (None, "91", "2", 1, 0),
        ("SP", "91", "1", 4, 12),
    ]


def test_person_is_emitted_only_after_name_and_nickname_arrive(spark, feed, output_dir):
    def update_people(*rows):
        job = PersonDimensionJob(spark, output_dir)
        job.start_from(
            make_source_df(
                spark, STORED_PEOPLE, [person(7, "BIA", "B", "000000000002")]
            )
        )
        return collect_sorted(feed(job, (CANDIDATES, list(rows))))

    incomplete_candidate = candidate(voter=1, name="ANA", nickname=None)
    assert update_people(incomplete_candidate) == [(1, "BIA", "B", "000000000002")]
    assert update_people(
        candidate(voter="01", name=None, nickname="A"), candidate(voter=2, name="C")
    ) == [
        (1, "ANA", "A", "000000000001"),
        (2, "C", "B", "000000000002"),
    ]


def test_only_newer_valid_response_replaces_ingested_response(spark, feed, output_dir):
    header = "ano_eleicao,qtde_votos\n"
    job = ExtractIngestionJob(spark, output_dir)
    feed(
        job,
        (
            EXTRACTS,
            [
                make_response(1, header + "2014,5"),
                make_response(2, header + "1,2,3", area="b"),
            ],
        ),
    )
    newer_responses = [
        make_response(3, header + "2014,7\n2014", minute=1),
        make_response(4, "", area="b", minute=1),
    ]
    assert collect_sorted(feed(job, (EXTRACTS, newer_responses)), VOTE_COUNT) == [
        (None,),
        (7,),
    ]
    summary_df = summarize_vote_requests(job.store.current()).drop("ano", "cargo")
    assert collect_sorted(summary_df) == [("a", 3, 2, 0, 7), ("b", 2, 0, 1, 0)]


@pytest.mark.parametrize(
    ("kind", "expected"), [(RunningTable.of_sums, 10), (RunningTable.of_latest, 1)]
)
def test_running_table_compaction_preserves_content(spark, kind, expected):
    table = replace(kind("t", ["key"]), max_writes=2)
    store = Store(spark)
    for value in (4, 3, 2, 1):
        with store.commit() as txn:
            table.add(
                txn,
                make_df(spark, "n bigint, key int", [(value, None), (value, value)]),
            )
    assert len(store.current().paths("t")) == 2
    actual = collect_sorted(table.read(store.current()), "key", "n")
    assert actual == [(None, expected), (1, 1), (2, 2), (3, 3), (4, 4)]


def test_cli_runs_streaming_job_until_caught_up(spark, tmp_path, output_dir):
    for name in ("a", "b"):
        write_parquet_file(
            tmp_path / "votes" / f"{name}.parquet", VOTES, [vote(count=2)]
        )
    options = [
        "--landing",
        str(tmp_path),
        "--output",
        output_dir,
        "--files-per-batch",
        "1",
    ]
    main(["stream", "vote-totals", *options])
    job = VoteTotalsJob(spark, output_dir)
    assert collect_sorted(job.result(), VOTE_COUNT) == [(4,)]
    assert job.store.current().notes["last_batch"] == 1
