"""UTC date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY
_MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(epoch_col: str = "rated_at") -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999."""
    return col(epoch_col).between(0, _MAX_EPOCH_SECONDS)


def period_number(epoch_time: Column, period_length: int) -> Column:
    """Return the number of whole periods since the epoch.

    Times at most `period_length` apart fall in the same or adjacent periods.
    """
    return call_function("div", epoch_time, lit(period_length))


def utc_date(epoch_col: str = "rated_at") -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    return when(
        is_valid_epoch(epoch_col),
        date_from_unix_date(period_number(col(epoch_col), DAY).cast("int")),
    )


def utc_date_of_timestamp(timestamp_col: str) -> Column:
    """Convert a timestamp to a UTC date."""
    micros = unix_micros(timestamp_col)
    micros_per_day = DAY * MICROS_PER_SECOND
    return date_from_unix_date(
        period_number(micros - pmod(micros, lit(micros_per_day)), micros_per_day).cast(
            "int"
        )
    )
