"""Arithmetic on UTC timestamps stored without a time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, floor, lit, weekday

from payledger.functions.numbers import floor_divide

EPOCH = datetime(1970, 1, 1)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(UTC))


def timestamp(moment: datetime | None) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return lit(moment and as_utc(moment).isoformat(" ")).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Build an interval literal, rounded down to whole seconds."""
    return lit(duration // timedelta(seconds=1)).cast("interval second")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return timestamp(EPOCH) + seconds.try_cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def time_slot(time_column: str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    seconds = seconds_between(timestamp(EPOCH), col(time_column))
    return floor_divide(seconds, duration // timedelta(seconds=1))


def day_of(time_column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return col(time_column).cast("date")


def week_of(time_column: str) -> Column:
    """Return the week start date (Monday) of a timestamp column."""
    day = day_of(time_column)
    return date_sub(day, weekday(day))
