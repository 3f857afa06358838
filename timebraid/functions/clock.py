"""Exact time arithmetic in integer microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_diff,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

MICROSECOND = timedelta(microseconds=1)
SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US

# Sentinel that sorts before every timestamp and offset.
MIN_TIMESTAMP_US = -(2**63)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_sortable_long(df: DataFrame, col_name: str) -> Column:
    """Convert a column to an order-preserving bigint; dates and timestamps become epoch microseconds."""
    column = col(col_name)
    match df.schema[col_name].dataType:
        case TimestampType():
            return unix_micros(column)
        case TimestampNTZType():
            return timestamp_diff(
                "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), column
            )
        case DateType():
            return unix_date(column).cast("bigint") * DAY_US
        case IntegralType() | BooleanType():
            return column.cast("bigint")
        case other:
            raise TypeError(
                f"{col_name} must be a time or an integer, not {other.simpleString()}"
            )


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``, toward negative infinity."""
    return value - pmod(value, lit(width))


def elapsed_us(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Add an exact duration to a timestamp. An interval would add calendar days in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_micros(floor_to(unix_micros(timestamp), HOUR_US))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        (floor_to(unix_micros(timestamp), DAY_US) / DAY_US).cast("int")
    )
