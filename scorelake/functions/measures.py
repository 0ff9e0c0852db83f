"""Percentages and other numeric helpers, shared so that reports compute them consistently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPSILON = 1e-9


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals.

    The result is null if the denominator is zero. Rounding uses integer arithmetic because doubles
    round ties such as 1.005 incorrectly.
    """
    basis_points = F.call_function(
        "div",
        numerator * 20_000 + denominator,
        F.when(denominator > 0, denominator * 2),
    )
    return basis_points / 100.0


def zero_if_negligible(value: Column) -> Column:
    """Replace floating-point noise with zero, since its sign would be misleading."""
    return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def widen_count(count: Column) -> Column:
    """Cast a count to decimal so that products of counts stay exact where ``bigint`` would overflow."""
    return count.cast("decimal(38,0)")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def logistic(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))
