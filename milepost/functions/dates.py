"""Date and time helpers. Timestamps are interpreted in UTC regardless of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches day/month/year for years from 1900 onwards, with optional surrounding spaces.
_DAY_FIRST_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/(19[0-9]{2}|[2-9][0-9]{3}) *\z"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used by ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    interval_micros = F.lit(to_microseconds(interval))
    return F.call_function(
        "div", micros - F.pmod(micros, interval_micros), interval_micros
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.lit(datetime.combine(day, time(tzinfo=timezone.utc)))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp (0-23)."""
    return F.pmod(time_bucket(timestamp, timedelta(hours=1)), F.lit(24)).cast("int")


def iso_weekday(day: Column) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def first_of_month(year_month: Column) -> Column:
    """Convert a ``yyyy-MM`` string to the first day of that month."""
    return year_month.cast("date")


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(day.cast("string"), 1, 7)


def month_index_label(month_index: Column) -> Column:
    """Format a month index (months since January of year 0) as ``yyyy-MM``."""
    return month_label(
        F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a ``d/M/yyyy`` or ``dd/MM/yyyy`` date. Invalid input returns null without raising."""
    year_first = F.when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"),
    )
    return year_first.try_cast("date")
