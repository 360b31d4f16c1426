"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds, the resolution of a Spark timestamp.
MINUTE = 60 * 1_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The Unix epoch, 1970-01-01, was a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def period_index(timestamp: Column, duration: int) -> Column:
    """Return the epoch-based index of the ``duration``-microsecond period for ``timestamp``."""
    micros = unix_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(duration)), lit(duration))


def period_start(index: Column, duration: int) -> Column:
    """Return the start timestamp of a period identified by ``period_index``."""
    return timestamp_micros(index * duration)


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the UTC week containing ``timestamp``."""
    day = period_index(timestamp, DAY)
    return date_from_unix_date((day - pmod(day + _EPOCH_WEEKDAY, lit(7))).cast("int"))


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
