"""Date and time expressions in UTC (payment network time), regardless of session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Night-time hours: 23:00 to 05:59.
OFF_HOURS = (23, 0, 1, 2, 3, 4, 5)


def to_micros(interval: timedelta) -> int:
    return interval // timedelta(microseconds=1)


def time_bucket(ts: Column | str, interval: timedelta) -> Column:
    """Return the number of intervals from the Unix epoch to the timestamp, rounded down."""
    return F.call_function(
        "div",
        F.unix_micros(ts) - _micros_into_bucket(ts, interval),
        F.lit(to_micros(interval)),
    )


def _micros_into_bucket(ts: Column | str, interval: timedelta) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(to_micros(interval)))


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def next_monday(ts: Column | str) -> Column:
    """Return the first Monday at 00:00 UTC strictly after the timestamp."""
    return utc_midnight(F.next_day(utc_date(ts), "Monday"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return F.timestamp_micros(F.unix_date(date) * F.lit(to_micros(DAY)))


def utc_hour(ts: Column | str) -> Column:
    return F.floor(_micros_into_bucket(ts, DAY) / to_micros(HOUR)).cast("int")


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format the timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", time_bucket(ts, timedelta(seconds=1)), epoch).cast(
        "string"
    )
