"""Hour buckets and calendar features.

Trip timestamps have no time zone (``timestamp_ntz``) and are interpreted as UTC. Nothing here
depends on the session time zone, which rules out ``date_trunc`` and ``date_format`` on timestamps:
both shift values that fall in a daylight-saving gap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofyear,
    expr,
    floor,
    lit,
    substring_index,
    unix_timestamp,
    weekday,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = SECONDS_PER_HOUR * HOURS_PER_DAY
DAYS_PER_WEEK = 7
DAYS_PER_CYCLE = 365
HOURS_PER_CYCLE = DAYS_PER_CYCLE * HOURS_PER_DAY

Holidays = Mapping[int, Sequence[int]]

# Holidays by year, as day-of-year numbers (1 is 1 January).
HOLIDAYS: Holidays = {
    2014: (1, 20, 48, 106, 131, 146, 167, 185, 244, 286, 315, 331, 332, 359, 360),
    2015: (1, 19, 47, 106, 130, 145, 172, 184, 250, 285, 315, 330, 331, 359),
}


def timestamp_from_epoch_second(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 SECOND") * seconds
    )


def timestamp_from_epoch_hour(hours: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return timestamp_from_epoch_second(hours.cast("long") * SECONDS_PER_HOUR)


def epoch_second(ts: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    seconds = unix_timestamp(ts)
    # unix_timestamp truncates toward zero, which rounds up fractional timestamps before 1970.
    rounded_up = (ts < timestamp_from_epoch_second(lit(0))) & (
        ts < timestamp_from_epoch_second(seconds)
    )
    return seconds - rounded_up.cast("long")


def epoch_slot(ts: Column, slot_seconds: int) -> Column:
    """Return the index of the epoch-aligned window of ``slot_seconds`` that contains ``ts``."""
    return floor(epoch_second(ts) / slot_seconds)


def epoch_hour(ts: Column) -> Column:
    """Return hours since the Unix epoch, rounded down."""
    return epoch_slot(ts, SECONDS_PER_HOUR)


def hour_bucket(ts: Column, cycle: int | None = HOURS_PER_CYCLE) -> Column:
    """Compute ``tf``: epoch hours modulo ``cycle``, or plain epoch hours if ``cycle`` is ``None``.

    This is not the hour of the year: leap days have shifted bucket zero to late December. The
    remainder keeps its sign, so timestamps before 1970 give negative buckets.
    """
    if cycle is None:
        return epoch_hour(ts)
    return floor(epoch_second(ts) % (cycle * SECONDS_PER_HOUR) / SECONDS_PER_HOUR)


def bucket_day(tf: Column) -> Column:
    """Return an hour bucket's day index in a seven-day cycle. The weekday varies by year."""
    return (floor(tf / HOURS_PER_DAY) % DAYS_PER_WEEK).cast("int")


def bucket_hour(tf: Column) -> Column:
    """Return an hour bucket's hour of day."""
    return (tf % HOURS_PER_DAY).cast("int")


def _is_listed_holiday(year: Column, day: Column, holidays: Holidays) -> Column:
    """Check whether ``day`` is a listed holiday in ``year``. Unlisted years have no holidays."""
    is_holiday = lit(False)
    for holiday_year, holiday_days in holidays.items():
        is_holiday |= (year == holiday_year) & day.isin(*holiday_days)
    return coalesce(is_holiday, lit(False))


def falls_on_holiday(ts: Column, holidays: Holidays = HOLIDAYS) -> Column:
    """Check whether a date or timestamp falls on a calendar holiday."""
    return _is_listed_holiday(F.year(ts), dayofyear(ts), holidays)


def bucket_holiday_flag(
    year: Column, tf: Column, holidays: Holidays = HOLIDAYS
) -> Column:
    """Compute the ``is_holiday`` feature: 1 if ``tf % 365`` is in the year's holiday list, else 0.

    The demand model compares hours against day numbers, so this flag does not follow the calendar.
    Use :func:`falls_on_holiday` for calendar holidays.
    """
    return _is_listed_holiday(year, tf % DAYS_PER_CYCLE, holidays).cast("int")


def iso_weekday(ts: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(ts) + 1


def year_month(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring_index(ts.cast("date").cast("string"), "-", 2)


def month_of_hour(hours: Column) -> Column:
    """Return the month of an :func:`epoch_hour` as ``yyyy-MM``."""
    return year_month(timestamp_from_epoch_hour(hours))
