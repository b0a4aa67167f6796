"""Numeric expressions for aggregates, ratios, explicit rounding modes and integer bitmaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    count,
    expr,
    lit,
    nullif,
    shiftright,
    try_divide,
)


def sum_or_zero(counts: Column | str) -> Column:
    """Sum the counts in a group, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(counts), lit(0))


def exact_mean(values: Column | str) -> Column:
    """Compute a group's mean as a double from its exact sum. ``avg`` would round a decimal mean."""
    return try_divide(F.sum(values).cast("double"), count(values))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers and round half up to an integer; return null on division by zero."""
    dividend = numerator.cast("decimal(30,0)")
    divisor = nullif(denominator, lit(0)).cast("decimal(30,0)")
    return call_function("div", dividend * 2 + divisor, divisor * 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimals, or null if ``total`` is 0."""
    basis_points = rounded_ratio(part.cast("decimal(20,0)") * 10000, total)
    return (basis_points.cast("decimal(7,0)") / 100).cast("decimal(5,2)")


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero."""
    return F.round(value).cast("bigint")


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even. Floating-point error beyond six decimals is ignored."""
    return bround(F.round(value, 6)).cast("bigint")


def bitmap_block(key_column: str) -> Column:
    """Return the index of the 64-bit bitmap block that contains the key."""
    return shiftright(key_column, 6)


def bitmap_bit(key_column: str) -> Column:
    """Return the key's bitmask within its :func:`bitmap_block`. Aggregate with ``bit_or`` for an exact key set."""
    return expr(f"shiftleft(1L, int({key_column} & 63))")
