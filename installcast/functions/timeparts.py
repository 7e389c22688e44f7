"""Date and time expressions. Results for `timestamp_ntz` columns are independent of the time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    dayofyear,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    timestamp_add,
    unix_micros,
    weekofyear,
)

# Output column name -> Spark function. Weekdays start at Sunday = 1; weeks are ISO weeks.
CALENDAR_PARTS = {
    "dt_day": dayofmonth,
    "dt_hour": hour,
    "dt_minute": minute,
    "dt_second": second,
    "dt_dayofyear": dayofyear,
    "dt_dayofweek": dayofweek,
    "dt_weekofyear": weekofyear,
}


def calendar_parts(time_col: str, *names: str) -> dict[str, Column]:
    """Extract the named calendar parts (default: all seven) as a mapping for `withColumns`."""
    return {name: CALENDAR_PARTS[name](time_col) for name in names or CALENDAR_PARTS}


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime. Plain `lit` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "microsecond",
        unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def date_of(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(time_col).cast("date")


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour.

    `date_trunc` would convert through the session time zone and shift timestamps that fall in a
    daylight saving time gap.
    """
    return date_of(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )
