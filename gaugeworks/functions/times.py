"""Arithmetic on timezone-naive UTC timestamps.

Spark's `date_trunc`, `timestampdiff` and `unix_micros` use the session time zone, which shifts
timestamps around daylight saving transitions. These expressions are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
)

MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: datetime) -> Column:
    return lit(moment.isoformat()).cast("timestamp_ntz")


def validate_date_range(start: date, end: date) -> None:
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    validate_date_range(start, end)
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(moment: Column) -> Column:
    return micros_between(time_literal(datetime(1970, 1, 1)), moment)


def hour_floor(moment: Column) -> Column:
    """Truncate `moment` to the start of the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def hour_ceiling(moment: Column) -> Column:
    """Return the first hour boundary at or after `moment`."""
    return hour_floor(moment + lit(timedelta(hours=1, microseconds=-1)))


def arrival_lag_days() -> Column:
    """Return the days from a reading's event date to its delivery date; negative if the device clock is ahead."""
    return datediff("logical_date", col("event_timestamp").cast("date"))
