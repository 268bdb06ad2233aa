"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``unix_micros``, ``timestamp_diff`` and ``date_trunc`` convert these values through the session time
zone, which can shift them near a daylight saving transition. The expressions here are independent
of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def midnight(day: str) -> Column:
    """Return the start of a day given as ``YYYY-MM-DD``."""
    return F.lit(day).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01."""
    return micros_between(midnight("1970-01-01"), time)


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds, for timestamp arithmetic."""
    return F.make_dt_interval(secs=F.lit(seconds))


def hour_start(time: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Return the date of the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def in_year(time: Column, year: int) -> Column:
    """Check whether the timestamp is in ``year``, using a range for Parquet predicate pushdown."""
    return (time >= midnight(f"{year:04d}-01-01")) & (
        time < midnight(f"{year + 1:04d}-01-01")
    )
