"""Sums, means and ratios that safely handle 64-bit counters, nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Return the aggregate sum, treating nulls as 0."""
    return F.coalesce(F.sum(values), F.lit(0))


def decimal_sum(values: Column) -> Column:
    """Return the exact aggregate sum of 64-bit integers, as a decimal to avoid overflow."""
    return F.sum(values.cast("decimal(22,0)"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(value_sum: Column, count: Column) -> Column:
    """Return ``value_sum / count`` rounded half up to four places, or null if the count is 0.

    Decimal division already rounds, and double rounding can be off by one in the last digit. To
    avoid this, the quotient is first truncated to five decimal places.
    """
    scaled = value_sum.cast("decimal(32,0)") * 100_000
    truncated = F.try_divide(scaled - F.try_mod(scaled, count), count)
    return (truncated / 100_000).cast("decimal(24,4)")


def round_score(score: Column) -> Column:
    """Round away floating-point noise so that mathematically equal scores tie.

    Spark's ``round`` creates a decimal object for every row and is much slower.
    """
    return F.rint(score * 1e9) / 1e9


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer column, rounding up."""
    return F.call_function(
        "div", dividend.cast("bigint") + (divisor - 1), F.lit(divisor)
    )
