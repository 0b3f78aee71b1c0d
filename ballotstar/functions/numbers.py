"""Numeric parsing that tolerates malformed strings, and exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotstar.functions.text import matches

_NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_ZERO_PATTERN = rf"(?![ +0.-]*+[1-9]){_NUMBER_PATTERN}"
_SHORT_NUMBER_PATTERN = rf"(?![ +0.-]*+(?:[0-9]\.?){{19}}[0.]*+[1-9]){_NUMBER_PATTERN}"
_PLAIN_INTEGER_PATTERN = "[0-9]{1,18}"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number, allowing a sign, exponent and outer spaces."""
    # Every valid first character sorts before ":", so alphabetic strings skip the regex match.
    return (text < ":") & matches(text, _NUMBER_PATTERN)


def to_double(text: Column) -> Column:
    """Parse ``text`` as a double, or return null. Rejects ``NaN``, ``Infinity`` and ``1d``."""
    return F.when(is_number(text), text.try_cast("double"))


def to_long(text: Column) -> Column:
    """Parse ``text`` as a long, returning null unless it is an integer that fits in 64 bits.

    Accepts ``007``, ``12.0`` and ``1e3``; rejects ``1.5`` and ``12,0``. The decimal cast is only
    used when it is lossless: at most 19 significant digits and a magnitude of at least 1.
    """
    as_decimal = text.try_cast("decimal(38,19)")
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    return (
        F.when(matches(text, _PLAIN_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(matches(text, _ZERO_PATTERN), 0)
        .when(
            matches(text, _SHORT_NUMBER_PATTERN) & in_range & (as_decimal % 1 == 0),
            as_decimal.try_cast("bigint"),
        )
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(column)))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two 64-bit integers as decimals to avoid overflow and rounding."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, avoiding the cast to double that ``/`` applies."""
    return F.call_function("div", dividend, divisor)
