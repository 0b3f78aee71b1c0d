"""Tests for loading raw responses, vote corrections and people into stored tables."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotstar.cli import main
from ballotstar.model import BALLOT_NUMBER, VOTE_COUNT, TOTAL_VOTES, VOTER_ID, YEAR
from ballotstar.plans.corrections import (
    CURRENT_COUNTS_TABLE,
    UNKEYED_VOTES_TABLE,
    merge_corrections,
)
from ballotstar.plans.extracts import (
    VOTE_FEED,
    validate_responses,
    ingest_feed,
    refresh,
)
from ballotstar.plans.people import consolidate_stored_people, upsert_people_stable_ids
from ballotstar.plans.scans import scan_votes
from ballotstar.plans.totals import candidate_vote_totals
from ballotstar.quality.intake import (
    QUARANTINED_VOTES_TABLE,
    VALID_VOTES_TABLE,
    validate_and_store_votes,
)
from ballotstar.sources.bodies import parse_records
from ballotstar.sources.formats import MISSING_TOKENS
from ballotstar.sources.store import Store
from ballotstar.sources.tables import CANDIDATES, EXTRACTS, STORED_PEOPLE, VOTES
from tests.builders import (
    candidate,
    make_source_df,
    person,
    make_response,
    make_df,
    vote,
    write_tables,
)
from tests.checks import get_physical_plan, collect_sorted

HEADER = "ANO_ELEICAO,QTDE_VOTOS\r\n"


def reference_parse_csv(text: str) -> list[tuple[list[str], bool]]:
    """Parse CSV character by character, returning (fields, has_unclosed_quote) per record."""
    records = []
    fields = [""]
    in_quotes = False
    at_field_start = True
    is_blank = True
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if not in_quotes and (char == "\n" or pair == "\r\n"):
            records += [] if is_blank else [(fields, False)]
            fields = [""]
            at_field_start = True
            is_blank = True
            continue
        if in_quotes and pair == '""':
            fields[-1] += '"'
            pos += 1
        elif char == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
        at_field_start = char == "," and not in_quotes
        is_blank = False
    return records if is_blank else [*records, (fields, in_quotes)]


def test_parse_records_matches_reference_parser(spark):
    # Fuzz with random token sequences to exercise every CSV parser state.
    rng = random.Random(5)
    tokens = ['"', '"', ",", ",", "\n", "\r\n", "\r", "a", "NA", " ", "\\", "é"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(4000)]
    expected = Counter()
    for index, text in enumerate(texts):
        for fields, has_unclosed_quote in reference_parse_csv(text):
            error = (
                "unclosed_quote"
                if has_unclosed_quote
                else "too_many_fields" if len(fields) > 3 else None
            )
            values = [
                None if field in MISSING_TOKENS else field for field in [*fields, ""]
            ]
            expected[index, error, values[1], values[0], None] += 1

    bodies = [(index, f'\ufeff\r\n"B",a,b\n{text}') for index, text in enumerate(texts)]
    actual = parse_records(
        make_df(spark, "n int, body string", bodies), ["a", "b", "absent"]
    )
    assert Counter(collect_sorted(actual.drop("record_no", "record"))) == expected


def test_large_quoted_field_is_not_truncated(spark):
    body = 'a\n"' + 'x"",\n' * 200_000 + '"\n'
    actual = parse_records(make_df(spark, "body string", [(body,)]), ["a"])
    assert collect_sorted(actual.select("fault", F.length("a"))) == [(None, 800_000)]


def test_ingest_quarantines_malformed_input_and_is_idempotent(spark):
    extracts = [
        make_response(1, HEADER + '2014,12.0\r\n2010\r\n2014,1,extra\r\n2014,"cut'),
        make_response(2, "<html>try later</html>"),
        make_response(3, None),
        make_response(4, HEADER + "2014,5\r\n", source="legendas"),
    ]
    store = Store(spark)
    for _ in range(2):
        snapshot = ingest_feed(
            store, VOTE_FEED, make_source_df(spark, EXTRACTS, extracts)
        )
    assert collect_sorted(snapshot.read(VOTE_FEED.table), YEAR, VOTE_COUNT) == [
        ("2010", None),
        ("2014", 12),
    ]
    assert snapshot.paths(VOTE_FEED.table)[0].endswith("/year=2010/office=other")
    assert collect_sorted(snapshot.read(VOTE_FEED.quarantine_table)) == [
        (1, 2, "too_many_fields", "2014,1,extra"),
        (1, 3, "unclosed_quote", '2014,"cut'),
        (2, None, "no_header", "<html>try later</html>"),
        (3, None, "empty", None),
    ]


def test_responses_are_validated_against_source_schema(spark):
    extracts = [
        make_response(1, "\ufeff\r\n"),
        make_response(2, "uf\n1"),
        make_response(3, "zz,ano_eleicao,Extra,extra,hora_geracao"),
        make_response(4, HEADER + '1,2\n1\n1,2,3\n"1'),
    ]
    report_df = validate_responses(make_source_df(spark, EXTRACTS, extracts))
    assert collect_sorted(report_df.drop("source_name", "missing_columns")) == [
        (1, "empty", None, None, None, None),
        (2, "no_header", None, None, None, None),
        (3, "no_rows", 0, 0, 0, "extra,zz"),
        (4, "ok", 4, 2, 1, ""),
    ]


def test_refresh_replaces_only_rows_of_refetched_request(spark):
    store = Store(spark)

    def load(*extracts):
        snapshot = refresh(
            store, make_source_df(spark, EXTRACTS, list(extracts)), [VOTE_FEED]
        )
        return collect_sorted(snapshot.read(VOTE_FEED.table), "extract_id", VOTE_COUNT)

    original = make_response(1, HEADER + "2014,1\n2014,1\n1,2,3", minute=5)
    other_area = make_response(2, HEADER + "2014,2", area="b")
    earlier_year = make_response(3, HEADER + "2010,3", year="2010")
    initial_rows = load(original, original, other_area, earlier_year)
    assert initial_rows == [(1, 1), (1, 1), (2, 2), (3, 3)]

    stale = make_response(4, HEADER + "2014,4", minute=4)
    malformed = make_response(5, "error", minute=9)
    assert load(original, stale, malformed) == initial_rows
    assert load(make_response(6, HEADER, minute=5)) == [(2, 2), (3, 3)]
    assert collect_sorted(store.read(VOTE_FEED.quarantine_table), "extract_id") == [
        (1,),
        (5,),
    ]


def as_csv(*rows):
    return "\n".join(
        [",".join(rows[0]).upper(), *(",".join(row.values()) for row in rows)]
    )


def test_refresh_rewrites_one_bucket_and_leaves_other_years_unchanged(spark):
    def load(*extracts):
        snapshot = refresh(
            store, make_source_df(spark, EXTRACTS, list(extracts)), [VOTE_FEED]
        )
        return set(snapshot.paths(VOTE_FEED.table))

    store = Store(spark)
    area_responses = [make_response(n, as_csv(vote()), area=str(n)) for n in range(30)]
    paths_before = load(
        *area_responses,
        make_response(30, as_csv(vote(year=2010)), area="0", year="2010"),
    )
    (rewritten_path,) = paths_before - load(
        make_response(31, as_csv(vote(count=5)), area="0", minute=1)
    )
    assert "/year=2014/office=3/bucket=" in rewritten_path and len(paths_before) > 5
    assert Counter(collect_sorted(store.read(VOTE_FEED.table), VOTE_COUNT)) == {
        (1,): 30,
        (5,): 1,
    }


def test_merge_corrections_rewrites_only_affected_bucket(spark):
    def merge(*rows):
        return set(
            merge_corrections(store, make_source_df(spark, VOTES, list(rows))).paths(
                CURRENT_COUNTS_TABLE
            )
        )

    store = Store(spark)
    paths_before = merge(*(vote(section=n) for n in range(30)))
    assert (
        len(paths_before) > 5
        and len(paths_before - merge(vote(section=0, count=5))) == 1
    )
    assert Counter(collect_sorted(store.read(CURRENT_COUNTS_TABLE), VOTE_COUNT)) == {
        (1,): 29,
        (5,): 1,
    }


@pytest.mark.parametrize(
    "load", [lambda store, df: ingest_feed(store, VOTE_FEED, df), refresh]
)
def test_scan_votes_prunes_store_partitions(spark, tmp_path, configure, load):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    matching_vote = vote(office=6, uf="DZ", count=4)
    extracts = [
        make_response(1, as_csv(matching_vote)) | {"cargo": "6"},
        make_response(2, as_csv(vote(), matching_vote)),
        make_response(3, as_csv(vote(year=2010, office=6)), year="2010")
        | {"cargo": "6"},
    ]
    load(Store(spark, str(tmp_path)), make_source_df(spark, EXTRACTS, extracts))
    pruned_files = [
        f
        for f in tmp_path.rglob("*.parquet")
        if re.search("year=2010|office=3", str(f))
    ]
    for file in pruned_files:
        file.write_text("spoilt by the test, so that opening it fails")
    result = scan_votes(spark, str(tmp_path))
    assert len(pruned_files) == 2 and collect_sorted(result, VOTE_COUNT) == [(8,)]
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ = 2014[^\]]*office#\d+ = 6",
        get_physical_plan(result),
    )


def test_loaded_responses_are_readable_by_downstream_jobs(spark, tmp_path):
    extracts = [
        make_response(1, as_csv(vote(count=1))),
        make_response(2, as_csv(vote(count=30), vote(count="12.0")), minute=1),
        make_response(3, as_csv(candidate(voter=7)), source="candidatos"),
    ]
    raw_dir = write_tables(tmp_path, (EXTRACTS, extracts))
    loaded_dir = f"{tmp_path}/loaded"
    main(["load", "--input", raw_dir, "--output", loaded_dir])
    totals = candidate_vote_totals(spark, loaded_dir)
    assert collect_sorted(totals, VOTER_ID, TOTAL_VOTES) == [("000000000007", 42)]


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_merge_corrections_keeps_latest_count_regardless_of_arrival_order(spark, order):
    batches = [
        [
            vote(ballot=1, count=9),
            vote(ballot=2, count="x"),
            vote(ballot=3, count=9, date=None),
        ],
        [vote(ballot=1, time="19:00:00"), vote(ballot=2, count=-1), vote(ballot=3)],
    ]
    batches[1].append(vote(zone=None))
    store = Store(spark)
    for index in order:
        merge_corrections(store, make_source_df(spark, VOTES, batches[index]))
    assert collect_sorted(
        store.read(CURRENT_COUNTS_TABLE), BALLOT_NUMBER, VOTE_COUNT
    ) == [("1", 1), ("2", -1), ("3", 1)]
    assert [row.asDict() for row in store.read(UNKEYED_VOTES_TABLE).collect()] == [
        vote(zone=None)
    ]


def test_validation_routes_each_vote_row_to_exactly_one_table(spark, rough_dir):
    votes = VOTES.read(spark, rough_dir)
    store = Store(spark)
    for _ in range(2):
        validate_and_store_votes(store, votes)
    valid_df = store.read(VALID_VOTES_TABLE)
    assert (
        valid_df.count() + store.read(QUARANTINED_VOTES_TABLE).count() == votes.count()
    )
    assert dict(valid_df.dtypes)[VOTE_COUNT] == "bigint"
    assert valid_df.filter(F.col(VOTE_COUNT) >= 0).count() == valid_df.count()


@pytest.fixture
def people_dir(tmp_path):
    existing_rows = [
        person(9, "ZECA", "Z", "000000000001"),
        person(10, "ÁLVARO", None, "000000000001"),
        person(11, None, "B", "000000000002"),
        person(20, "NOBODY", "N", None),
    ]
    incoming_rows = [
        candidate(voter=2, name="BIA"),
        candidate(voter=0, name="NEW", nickname=None),
    ]
    return write_tables(
        tmp_path, (STORED_PEOPLE, existing_rows), (CANDIDATES, incoming_rows)
    )


def test_consolidate_stored_people_is_idempotent(spark, people_dir, tmp_path):
    for _ in range(2):
        people = consolidate_stored_people(spark, people_dir, f"{tmp_path}/out")
        assert collect_sorted(people) == [(1, "ÁLVARO", "Z", "000000000001")]


def test_upsert_is_idempotent_and_never_changes_or_reuses_ids(
    spark, people_dir, tmp_path
):
    expected = [
        (10, "ÁLVARO", "Z", "000000000001", "unchanged"),
        (11, "BIA", "B", "000000000002", "updated"),
        (21, "NEW", None, "000000000000", "inserted"),
    ]
    assert (
        collect_sorted(upsert_people_stable_ids(spark, people_dir, f"{tmp_path}/out"))
        == expected
    )
    rerun_df = upsert_people_stable_ids(spark, people_dir, f"{tmp_path}/out")
    assert collect_sorted(rerun_df) == [(*row[:-1], "unchanged") for row in expected]
