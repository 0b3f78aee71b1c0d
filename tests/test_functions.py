"""Tests for parsing counts, timestamps, identifiers and names from raw strings."""

import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballotstar import model
from ballotstar.functions import election
from ballotstar.functions.numbers import to_double, to_long
from ballotstar.functions.text import normalize_name, row_digest, zero_pad
from ballotstar.model import RegionalLevel, list_election_slices, get_election_years
from ballotstar.sources.tables import VOTES
from tests.builders import make_source_df, make_df, vote


def evaluate(spark, expression, texts, column="text"):
    df = make_df(spark, f"{column} string", [(text,) for text in texts])
    return dict(df.select(column, expression).collect())


def test_to_long_accepts_only_64_bit_integer_values(spark):
    expected = {
        "007": 7,
        " 7 ": 7,
        "12.0": 12,
        "12.": 12,
        "1e3": 1000,
        "+.5E1": 5,
        "1200e-2": 12,
        "-1": -1,
        "-0.0": 0,
        "0e99999999999999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        "0" * 50 + "3": 3,
        "0." + "0" * 49 + "1e50": 1,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "x",
            "1.5",
            "12,0",
            "1 2",
            "7\n",
            "\t7",
            "٣",
            "1e",
            "--1",
            "NaN",
        ]
        + [
            "9223372036854775808",
            "1e19",
            "1e-999999999",
            "1e999999999",
            "1." + "0" * 40 + "1",
        ]
    )
    assert evaluate(spark, to_long(F.col("text")), expected) == expected


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0019.eE+- ", max_size=7), min_size=150, max_size=200))
def test_to_long_matches_exact_arithmetic(spark, texts):
    def reference_to_long(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None
        value = Fraction(text)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    actual = evaluate(spark, to_long(F.col("text")), texts)
    assert actual == {text: reference_to_long(text) for text in texts}


def test_to_double_accepts_only_decimal_notation(spark):
    expected = {" -1.5 ": -1.5, "1e3": 1000.0, ".5": 0.5}
    expected |= dict.fromkeys(["NaN", "Infinity", "1d", "0x10", "", "12,0", None])
    assert evaluate(spark, to_double(F.col("text")), expected) == expected


def test_zero_pad_keeps_leading_sign_and_never_truncates(spark):
    texts = [
        "5",
        "-5",
        "+5",
        "-",
        "",
        " 5",
        "#NULO#",
        "é𝒜",
        "123456789012",
        "-1234567890123",
    ]
    expected = {None: None, **{text: text.zfill(12) for text in texts}}
    assert evaluate(spark, zero_pad(F.col("text"), 12), expected) == expected


def test_valid_voter_id_returns_null_for_placeholders(spark):
    expected = {"123": "000000000123", "0001234567890": "0001234567890"}
    expected |= dict.fromkeys(
        [None, "", "0", "000", "-1", "+1", "#NULO#", "12 ", "12\n"]
    )
    assert (
        evaluate(spark, election.valid_voter_id(), expected, model.VOTER_ID) == expected
    )


def test_extraction_timestamp_requires_valid_date_and_time_and_ignores_dst(spark):
    expected = {
        ("29/02/2012", "23:59:59"): "2012-02-29 23:59:59",
        ("19/10/2014", "00:30:00"): "2014-10-19 00:30:00",
        ("29/02/2014", "10:00:00"): None,
        ("1/10/2014", "10:00:00"): None,
        ("05/10/2014 ", "10:00:00"): None,
        ("05/10/2014", "24:00:00"): None,
        ("05/10/2014", "23:59:60"): None,
        ("05/10/2014", None): None,
    }
    votes = make_source_df(
        spark, VOTES, [vote(date=date, time=time) for date, time in expected]
    )
    actual = votes.select(
        *model.TIMESTAMP_COLUMNS, election.extraction_timestamp().cast("string")
    ).collect()
    assert {(date, time): timestamp for date, time, timestamp in actual} == expected


def test_spending_cap_accepts_decimal_point_or_comma(spark):
    expected = {"1200": "1200.00", "1,5": "1.50", "0.01": "0.01"}
    expected |= dict.fromkeys(["0", "-1", "1.234", "1e3", "1" * 16, ".5", None])
    cap = election.spending_cap().cast("string")
    assert evaluate(spark, cap, expected, "despesa_max_campanha") == expected


def test_normalize_name_standardizes_accents_case_and_whitespace(spark):
    expected = {
        " joão\t da\r\nSilva ": "JOAO DA SILVA",
        "JOA\u0303O": "JOAO",
        " ": "",
        None: None,
    }
    assert evaluate(spark, normalize_name(F.col("text")), expected) == expected


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "a"),
        ("a", None),
        ("null", "a"),
        ("", "a"),
    ]
    digests = make_df(spark, "x string, y string", pairs * 2).select(
        row_digest(["x", "y"])
    )
    assert digests.distinct().count() == len(pairs)


def test_election_calendar_has_40_slices_and_rejects_unknown_offices():
    assert len(set(list_election_slices())) == 40
    assert get_election_years(13) == ("2000", "2004", "2008", "2012", "2016")
    assert get_election_years("1") == ("1998", "2002", "2006", "2010", "2014")
    with pytest.raises(ValueError):
        get_election_years(2)


def test_regional_levels_match_published_column_counts():
    column_counts = {
        level.value: len(level.group_columns) + 1 for level in RegionalLevel
    }
    assert column_counts == {
        0: 8,
        1: 10,
        2: 12,
        4: 14,
        5: 16,
        6: 19,
        7: 20,
        8: 17,
        9: 21,
    }
    assert model.MUNICIPALITY not in RegionalLevel.ZONE.geography
