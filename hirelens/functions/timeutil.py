"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_ts(value: datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start_micros(d: Column) -> Column:
    """Microseconds since the epoch at UTC midnight of a date."""
    return F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY)
