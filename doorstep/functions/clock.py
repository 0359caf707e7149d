"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

Spark's ``date_trunc`` and ``timestampdiff`` convert these timestamps through the session time zone, which
shifts values that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    lit,
    pmod,
    trunc,
    unix_timestamp,
    when,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

MICROS_PER_SECOND = 1_000_000

# Data types with a date component.
TIME_TYPES = DateType | TimestampType | TimestampNTZType


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def microsecond() -> Column:
    """Return a one-microsecond interval, the resolution of Spark timestamps."""
    return expr("INTERVAL '0.000001' SECOND")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr(f"INTERVAL {count:d} SECONDS")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the epoch, without time zone conversion."""
    return call_function("div", _to_column(timestamp) - _epoch(), microsecond())


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of :func:`epoch_micros`."""
    return _epoch() + microsecond() * micros


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact for all 64-bit integers."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the epoch, floored. ``unix_timestamp`` is faster but truncates toward zero."""
    timestamp = _to_column(timestamp)
    return when(timestamp >= _epoch(), unix_timestamp(timestamp)).otherwise(
        floor_div(epoch_micros(timestamp), MICROS_PER_SECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, flooring each to whole seconds first: 47.9 s to 49.1 s gives 2."""
    return epoch_seconds(end) - epoch_seconds(start)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from the epoch."""
    return floor(epoch_seconds(timestamp) / period_seconds)


def to_day(timestamp: Column | str) -> Column:
    """Return the date part of a date or timestamp."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_day(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_day(timestamp), "month")


@dataclass(frozen=True)
class DayRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"the end date {self.end} must come after the start date {self.start}"
            )

    def covers(self, timestamp: Column | str) -> Column:
        """Return whether a date or timestamp is in the range, in a form that allows predicate pushdown."""
        return (_to_column(timestamp) >= lit(self.start)) & (
            _to_column(timestamp) < lit(self.end)
        )

    def days(self) -> list[date]:
        """Return all dates in the range in ascending order."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days)
        ]
