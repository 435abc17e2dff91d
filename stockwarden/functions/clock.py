"""Date and time helpers. All dates are in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MONTHS = range(1, 13)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def past_months_range(today: date, months: int) -> tuple[date, date]:
    """Return the [start, end) dates of the `months` full months before the month of `today`."""
    return month_start(today, -months), month_start(today)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds without losing precision."""
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> Column:
    """Return midnight UTC on `day` as a timestamp literal."""
    return F.lit(datetime.combine(day, time(), UTC))


def in_date_range(ts_col: str, start: date, end: date) -> Column:
    """Return whether `ts_col` is in [start, end), in a form that supports predicate pushdown."""
    return (F.col(ts_col) >= start_of_day(start)) & (F.col(ts_col) < start_of_day(end))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the month containing `timestamp`."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the whole seconds elapsed between midnight and `timestamp`."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of `timestamp`, from 0 to 23."""
    return F.floor(second_of_day(timestamp) / SECONDS_PER_HOUR).cast("int")


def month_label(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyy-MM."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyyMMddHHmmss."""
    seconds = second_of_day(timestamp)
    return F.concat(
        F.date_format(utc_date(timestamp), "yyyyMMdd"),
        *(
            F.lpad(part.cast("string"), 2, "0")
            for part in (
                hour_of_day(timestamp),
                F.floor(seconds / 60) % 60,
                seconds % 60,
            )
        ),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def days_since(start: date, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`."""
    return F.datediff(end, F.lit(start))


def months_since(start: date, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return month_index(end) - (start.year * 12 + start.month)


def month_index(day: Column | str) -> Column:
    """Return a sequential index for the calendar month of `day`."""
    return F.year(day) * 12 + F.month(day)
