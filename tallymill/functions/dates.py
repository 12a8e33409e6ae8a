"""Strict date and timestamp parsing, and date arithmetic independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    timestamp_seconds,
    try_to_date,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tallymill.functions.text import full_match

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null for any other format or an invalid date."""
    # Spark also accepts looser formats and signed years, so require the date to round-trip.
    parsed_date = try_to_date(text)
    return when((parsed_date.cast("string") == text) & (text >= "0001"), parsed_date)


def compact_date(text: Column) -> Column:
    """Parse a strict yyyyMMdd date. Return null for any other format or an invalid date."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(full_match(text, r"(?!0000)\d{8}"), try_to_date(iso_text))


def parse_utc_timestamp(date_text: Column, time_text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date and HH:mm:ss time as a UTC timestamp, or null if invalid."""
    text = concat(date_text, lit(" "), time_text, lit("Z"))
    matches_format = full_match(text, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\dZ")
    return when(matches_format, try_to_timestamp(text))


def periods_since_epoch(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(timestamp, HOUR_SECONDS) * HOUR_SECONDS
    )


def year_start(year: Column | int) -> Column:
    """Return the first day of a year."""
    return make_date(lit(year), lit(1), lit(1))


def month_number(date: Column) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    return F.year(date) * 12 + month(date) - 1
