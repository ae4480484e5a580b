"""Helpers for timestamps without a time zone (``timestamp_ntz``).

Several built-ins (``date_format``, ``date_trunc``, ``timestampdiff``) first convert these values
to the session time zone, which shifts them around DST transitions. These helpers avoid that.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_date,
    hour,
    lit,
    make_dt_interval,
    minute,
    rpad,
    substring,
    translate,
    try_add,
    when,
)

TimestampLike = str | date

ISO_DATE_PATTERN = r"(19|2[0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
ISO_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a timestamp literal from a date, datetime or ISO string."""
    return lit(str(value)).cast("timestamp_ntz")


def start_of_today() -> Column:
    return current_date().cast("timestamp_ntz")


def as_date(time: str | Column) -> Column:
    return (col(time) if isinstance(time, str) else time).cast("date")


def month_of(time: str | Column) -> Column:
    """Return the calendar month as ``yyyy-MM``."""
    return substring(as_date(time).cast("string"), 1, 7)


def time_bucket_start(time: str, bucket_minutes: int) -> Column:
    """Floor ``time`` to a bucket of ``bucket_minutes`` minutes, aligned to midnight."""
    minute_of_day = hour(time) * 60 + minute(time)
    return as_date(time).cast("timestamp_ntz") + make_dt_interval(
        mins=minute_of_day - minute_of_day % bucket_minutes
    )


def add_days(time: Column, days: Column) -> Column:
    """Add ``days`` 24-hour periods to ``time``; return null on timestamp overflow."""
    return try_add(time, days.try_cast("interval day"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, truncating any fraction."""
    return (end - start).cast("bigint")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date in the years 1900-2999; return null if invalid."""
    return when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse strict ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` in years 1900-2999; return null if invalid."""
    return when(
        text.rlike(rf"\A{ISO_DATE_PATTERN}T{ISO_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_iso_timestamp(time: Column) -> Column:
    """Format as ISO 8601 with six fractional digits, omitting the fraction if it is zero."""
    text = translate(time.cast("string"), " ", "T")
    padded = rpad(text, len("yyyy-MM-ddTHH:mm:ss.ffffff"), "0")
    return when(text.contains("."), padded).otherwise(text)
