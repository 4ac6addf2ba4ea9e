"""UTC calendar arithmetic on epoch offsets."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)

from quern.functions.numbers import floor_divide

DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_year(epoch_seconds: Column) -> Column:
    """Return the UTC calendar year of a Unix timestamp in seconds."""
    days = floor_divide(epoch_seconds, int(DAY.total_seconds()))
    return year(date_from_unix_date(days.try_cast("int")))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(instant), to_micros(DAY)).cast("int")
    )


def period_start(instant: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``instant``, with windows aligned to the Unix epoch."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))
