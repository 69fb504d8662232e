"""Time helpers that do not depend on the session time zone.

Dates and hours are computed from epoch microseconds, so a UTC date is a UTC
date whatever zone the session uses. Parsing a text without an offset still
uses the session zone; ``inkstream.session.ensure_utc`` pins it to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(c: Column | str) -> Column:
    """Parse ISO-8601 text ('Z', '+00:00' or '+0000' offsets) to a timestamp.

    Text that doesn't start with a full date gives null; a bare time would
    otherwise be read as a time of the current day.
    """
    return F.when(_col(c).cast("string").rlike(r"^\s*\d{4}-\d{2}-\d{2}"), _col(c).try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """ISO day of week of a date: 1 = Monday to 7 = Sunday."""
    return (F.pmod(F.dayofweek(_col(day)) + 5, F.lit(7)) + 1).cast("int")


def week_start(day: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(_col(day), iso_weekday(day) - 1)


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(_MICROS_PER_HOUR))
