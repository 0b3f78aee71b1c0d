"""Shared column expressions that keep election domain definitions consistent across jobs."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotstar import model
from ballotstar.functions.conditions import any_of
from ballotstar.functions.numbers import to_long
from ballotstar.functions.text import matches, zero_pad
from ballotstar.model import BALLOT_NUMBER, OFFICE, YEAR, ElectionSlice


def vote_count() -> Column:
    """Parse the vote count as a long, returning null if it is not an integer."""
    return to_long(F.col(model.VOTE_COUNT))


def extraction_timestamp() -> Column:
    """Parse the extraction time as ``timestamp_ntz``; null if the date or time is invalid."""
    date, time = model.TIMESTAMP_COLUMNS
    year = F.substring(date, 7, 4)
    month = F.substring(date, 4, 2)
    day = F.substring(date, 1, 2)
    return F.when(
        matches(date, "[0-9]{2}/[0-9]{2}/[0-9]{4}")
        & matches(time, "[0-9]{2}:[0-9]{2}:[0-9]{2}"),
        F.concat_ws(" ", F.concat_ws("-", year, month, day), time).try_cast(
            "timestamp_ntz"
        ),
    )


def is_blank_or_void() -> Column:
    """Check whether the ballot number represents blank, void or annulled votes."""
    return F.col(BALLOT_NUMBER).isin(model.BLANK_BALLOT, *model.VOID_BALLOTS)


def is_valid_ballot() -> Column:
    """Check whether the ballot number identifies a party or a candidate."""
    return matches(BALLOT_NUMBER, "[0-9]{2,}") & ~is_blank_or_void()


def is_personal_ballot() -> Column:
    """Check whether a valid ballot number in a proportional race is a candidate, not a party."""
    return F.length(BALLOT_NUMBER) > 2


def ballot_party() -> Column:
    """Return the party number, which is the first two digits of the ballot number."""
    return F.substring(BALLOT_NUMBER, 1, 2)


def is_elected() -> Column:
    """Check whether the candidate was elected. An unknown outcome evaluates to false."""
    return F.coalesce(F.col(model.OUTCOME).isin(*model.ELECTED_OUTCOMES), F.lit(False))


def in_first_round() -> Column:
    """Check whether a row belongs to the first round of its contest."""
    return F.col(model.ROUND) == model.FIRST_ROUND


def for_offices(*offices: str) -> Column:
    """Check whether a row belongs to one of ``offices``."""
    return F.col(OFFICE).isin([str(office) for office in offices])


def in_slices(slices: Iterable[ElectionSlice]) -> Column:
    """Check whether a row's year and office match one of ``slices``."""
    offices_by_year = defaultdict(list)
    for year, office in slices:
        offices_by_year[year].append(office)
    return any_of(
        (F.col(YEAR) == year) & for_offices(*offices)
        for year, offices in offices_by_year.items()
    )


def has_four_digit_year() -> Column:
    """Check whether the year has four digits, so that string and numeric ordering agree."""
    return matches(YEAR, "[0-9]{4}")


def next_term_year() -> Column:
    """Return the four-digit year of the next election for the row's office."""
    return zero_pad((F.col(YEAR).try_cast("int") + model.TERM_YEARS).cast("string"), 4)


def padded_voter_id() -> Column:
    """Restore the voter id's leading zeros. Placeholder values are padded too."""
    return zero_pad(F.col(model.VOTER_ID), model.VOTER_ID_WIDTH)


def valid_voter_id() -> Column:
    """Return the zero-padded voter id, or null if it is non-numeric or all zeros."""
    return _valid_identifier(model.VOTER_ID, model.VOTER_ID_WIDTH)


def valid_taxpayer_id() -> Column:
    """Return the zero-padded taxpayer id, or null if it is non-numeric or all zeros."""
    return _valid_identifier(model.TAXPAYER_ID, model.TAXPAYER_ID_WIDTH)


def _valid_identifier(column: str, width: int) -> Column:
    return F.when(matches(column, "0*+[1-9][0-9]*"), zero_pad(F.col(column), width))


def spending_cap() -> Column:
    """Parse the declared spending cap, accepting a decimal point or comma; null if unknown."""
    raw_amount = F.col("despesa_max_campanha")
    amount = F.translate(raw_amount, ",", ".").try_cast("decimal(18,2)")
    return F.when(
        matches(raw_amount, "[0-9]{1,15}(?:[.,][0-9]{1,2})?") & (amount > 0), amount
    )


def plausible_age() -> Column:
    """Parse the age on election day; null if it is a placeholder or outside the range 18-110."""
    raw_age = F.col("idade_data_eleicao")
    age = raw_age.try_cast("int")
    return F.when(matches(raw_age, "[0-9]+") & age.between(18, 110), age)
