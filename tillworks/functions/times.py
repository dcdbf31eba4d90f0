"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Regex components of an ISO 8601 extended-format timestamp.
ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?+)"


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of ``period_micros`` intervals since the Unix epoch, rounded down."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(period_index(timestamp, MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return F.timestamp_micros(
        period_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on the given day."""
    return F.lit(datetime.combine(day, time(), UTC))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset; null if invalid."""
    # Spark's cast only accepts a zone offset if the seconds field is present.
    with_seconds = F.regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    return (
        F.when(
            text.rlike(rf"^{ISO_DATE}{_ISO_TIME}\z"), F.concat(with_seconds, F.lit("Z"))
        )
        .when(text.rlike(rf"^{ISO_DATE}{_ISO_TIME}{_ISO_ZONE}\z"), with_seconds)
        .when(text.rlike(rf"^{ISO_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .try_cast("timestamp_ltz")
    )
