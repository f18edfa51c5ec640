"""Expressions for averaging incomes, which are doubles in messages and decimals in tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    floor,
    greatest,
    lit,
    log2,
    rint,
    try_divide,
    when,
)

# Dividing by a power of two loses no precision and leaves headroom to sum any number of amounts.
_SUM_SCALE_FACTOR = 2.0**64
_MANTISSA_BITS = 53
_MIN_EXPONENT = -1074


def finite_or_null(amount: Column) -> Column:
    """Replace NaN and infinite values with null; a single one would otherwise propagate to the group's mean."""
    return when(F.abs(amount) < float("inf"), amount)


def scale_for_sum(amount: Column) -> Column:
    """Scale a finite amount down so that sums cannot overflow. Non-finite amounts become null."""
    return finite_or_null(amount) / _SUM_SCALE_FACTOR


def mean_from_scaled_sum(scaled_sum: Column, count: Column) -> Column:
    """Return the unscaled mean from a sum of ``scale_for_sum`` amounts, or null if ``count`` is zero."""
    return try_divide(scaled_sum, count) * _SUM_SCALE_FACTOR


def split_mantissa_exponent(amount: Column) -> tuple[Column, Column]:
    """Split a finite amount into an integer mantissa and a base-2 exponent.

    Sums of mantissas with the same exponent are exact, so an amount can later be retracted without rounding error.
    """
    exponent = greatest(
        floor(log2(F.abs(finite_or_null(amount)))) - _MANTISSA_BITS, lit(_MIN_EXPONENT)
    )
    return (finite_or_null(amount) / F.pow(2, exponent)).cast("long").cast(
        "decimal(38,0)"
    ), exponent


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to whole cents, stored as a double.

    Sums are exact, and therefore independent of row order, up to 2**53 cents. Beyond that they lose
    precision in the last digit, whereas a decimal sum would overflow.
    """
    return rint(amount.cast("double") * 100)


def mean_amount(amount: Column) -> Column:
    """Compute the unrounded mean of a decimal amount. ``avg`` on a decimal would round to six places."""
    return avg(to_cents(amount)) / 100


def income_bucket(amount: Column) -> Column:
    """Assign an amount to a bucket of width 100, so each bucket holds at most 10,000 distinct cent values."""
    return floor(amount.cast("double") / 100)
