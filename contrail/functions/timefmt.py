"""Zone-free conversions from epoch seconds to UTC wall-clock values.

Results never depend on the session or host time zone: epochs are added to a
zone-less 1970-01-01 instead of being cast through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail import config


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def epoch_to_utc(seconds: Column) -> Column:
    """UTC wall-clock time of an epoch, as a zone-less timestamp."""
    return F.timestamp_add("SECOND", seconds.cast("bigint"), _epoch_ntz())


def utc_hour_slot(seconds: Column) -> Column:
    """The epoch truncated to its UTC hour, as a zone-less timestamp."""
    secs = seconds.cast("bigint")
    return epoch_to_utc(secs - F.pmod(secs, F.lit(config.SECONDS_PER_HOUR)))


def utc_hour_of_day(seconds: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    secs = seconds.cast("bigint")
    return F.floor(F.pmod(secs, F.lit(config.SECONDS_PER_DAY)) / config.SECONDS_PER_HOUR).cast("int")


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch."""
    return epoch_to_utc(seconds).cast("date")


def utc_to_epoch(wall_clock: Column) -> Column:
    """Epoch seconds of a zone-less UTC timestamp; the inverse of :func:`epoch_to_utc`."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), wall_clock)
