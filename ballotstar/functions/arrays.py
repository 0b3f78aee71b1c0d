"""Column expressions for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A separate column does not guarantee this: the optimizer may inline it into a lambda, where it
    is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning null for a null array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
