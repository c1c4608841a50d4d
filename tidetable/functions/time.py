"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    month,
    pmod,
    timestamp_millis,
    unix_date,
    when,
    year,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Timestamps are 64-bit microseconds. Event times stay within TIME_LIMIT_MS of the epoch, which
# leaves room for two sentinel values that sort before and after every valid event time.
TIME_LIMIT_MS = 9_000_000_000_000_000
END_OF_TIME_MS = 9_100_000_000_000_000
START_OF_TIME_MS = -END_OF_TIME_MS

# Matches a minute-precision timestamp in yyyy-MM-dd HH:mm format.
MINUTE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]\z"


def duration_ms(duration: str) -> int:
    """Convert a duration such as ``"5 minutes"`` or ``"-2 minutes"`` to milliseconds."""
    milliseconds, remainder_ns = divmod(pd.Timedelta(duration).value, 1_000_000)
    if remainder_ns:
        raise ValueError(f"{duration!r} is not a whole number of milliseconds")
    return milliseconds


def to_epoch_ms(timestamp: str | datetime) -> int:
    """Convert a timestamp to epoch milliseconds. Timezone-naive values are treated as UTC."""
    return pd.Timestamp(timestamp).value // 1_000_000


def timestamp_literal(value: str | datetime) -> Column:
    """Create a timestamp literal. Timezone-naive values are treated as UTC."""
    return timestamp_millis(lit(to_epoch_ms(value)))


def is_valid_event_time(time_col: str) -> Column:
    """Check that the column holds non-null epoch milliseconds within the supported range."""
    value = col(time_col)
    return value.isNotNull() & value.between(-TIME_LIMIT_MS, TIME_LIMIT_MS)


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` down, toward negative infinity, to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Return the floor of ``value / divisor`` using exact integer arithmetic."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def utc_date(time_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(time_ms, DAY_MS))


def year_month(date: Column) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, such as 202403."""
    return year(date) * 100 + month(date)


def utc_month_sql(timestamp_col: str) -> str:
    """Build SQL for a timestamp's UTC month (``yyyyMM``), for expressions stored with a table."""
    date_sql = f"date_from_unix_date(floor(unix_seconds({timestamp_col}) / 86400))"
    return f"year({date_sql}) * 100 + month({date_sql})"


def format_minute(time_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm`` in UTC."""
    hour = floor_div(pmod(time_ms, lit(DAY_MS)), HOUR_MS).cast("string")
    minute = floor_div(pmod(time_ms, lit(HOUR_MS)), MINUTE_MS).cast("string")
    date = utc_date(time_ms).cast("string")
    return concat(date, lit(" "), lpad(hour, 2, "0"), lit(":"), lpad(minute, 2, "0"))


def parse_minute(text: Column) -> Column:
    """Parse UTC ``yyyy-MM-dd HH:mm`` to epoch milliseconds; null if malformed or before 1970."""
    epoch_day = unix_date(text.substr(1, 10).try_cast("date")).cast("long")
    hour = text.substr(12, 2).try_cast("long")
    minute = text.substr(15, 2).try_cast("long")
    is_valid = text.rlike(MINUTE_PATTERN) & (epoch_day >= 0)
    return when(is_valid, epoch_day * DAY_MS + hour * HOUR_MS + minute * MINUTE_MS)
