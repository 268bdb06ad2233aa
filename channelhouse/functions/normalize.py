"""Parse the API's counter, timestamp and duration strings. Malformed input returns null."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# String formats used by the API. Anchored with ``\z`` because ``$`` allows a trailing newline.
COUNTER_PATTERN = r"^ *[+-]?\d+ *\z"
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z\z"
DURATION_PATTERN = r"^P(?=.*\d)(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?\z"

# Seconds per week, day, hour, minute and second, in DURATION_PATTERN capture group order.
UNIT_SECONDS = (604800, 86400, 3600, 60, 1)


def parse_counter(text: Column) -> Column:
    """Parse signed decimal digits as a 64-bit integer, ignoring leading and trailing spaces."""
    return F.when(text.rlike(COUNTER_PATTERN), text.try_cast("bigint"))


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ssZ`` as a ``timestamp_ntz``, preserving the wall-clock time.

    The pattern is needed because the cast alone silently discards offsets such as ``+05:30``.
    """
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_duration(text: Column) -> Column:
    """Parse an ISO-8601 duration as whole seconds.

    Durations with months or years return null because those units have no fixed length.
    """
    amounts = [
        F.concat(F.lit("0"), F.regexp_extract(text, DURATION_PATTERN, group)).try_cast(
            "bigint"
        )
        for group in range(1, len(UNIT_SECONDS) + 1)
    ]
    seconds = [
        F.try_multiply(amount, F.lit(unit))
        for amount, unit in zip(amounts, UNIT_SECONDS)
    ]
    return F.when(text.rlike(DURATION_PATTERN), reduce(F.try_add, seconds))
