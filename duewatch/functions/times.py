"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    floor,
    lit,
    make_dt_interval,
    to_date,
    weekday,
)

SECONDS_PER_HOUR = 3600
_EPOCH = date(1970, 1, 1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of the given day as a timestamp."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def month_start_before(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months before `day`."""
    year, month = divmod(12 * day.year + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def calendar_day(column: str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(column)


def days_since(column: str, end_date: date) -> Column:
    """Count the calendar days from a date or timestamp column to `end_date`."""
    return datediff(lit(end_date), calendar_day(column))


def week_start(column: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return date_sub(calendar_day(column), weekday(calendar_day(column)))


def hours_interval(hours: int) -> Column:
    """Build a day-time interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def seconds_between(start: str, end: str) -> Column:
    """Return the exact elapsed time from `start` to `end` in decimal seconds."""
    return (col(end) - col(start)).cast("decimal(18,6)")


def hours_between(start: str, end: str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def time_slot(column: str, slot_hours: int) -> Column:
    """Return a timestamp's bucket index, using `slot_hours`-hour buckets from the Unix epoch."""
    slot_seconds = slot_hours * SECONDS_PER_HOUR
    epoch_days = datediff(calendar_day(column), lit(_EPOCH)).cast("bigint")
    second_of_day = (col(column) - calendar_day(column).cast("timestamp_ntz")).cast(
        "bigint"
    )
    return floor((epoch_days * 24 * SECONDS_PER_HOUR + second_of_day) / slot_seconds)
