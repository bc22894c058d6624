"""Timestamp parsing and UTC date/time helpers. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# RFC 3339 with up to microsecond precision, such as 2025-03-01T07:15:00.250Z or 2025-03-01T07:15:00+00:00.
_RFC3339_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 string as a timestamp. Return null for other formats and invalid dates."""
    return F.when(text.rlike(_RFC3339_PATTERN), text.try_cast("timestamp"))


def _floor_micros(timestamp: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(unit_micros))


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.call_function(
        "div", _floor_micros(timestamp, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
