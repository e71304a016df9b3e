"""Time bucketing on epoch milliseconds, flooring toward minus infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWENTY_MINUTES_MS = 1_200_000
DAY_MS = 86_400_000
HOUR_MS = 3_600_000
HALF_HOUR_MS = 1_800_000
MINUTE_MS = 60_000

#: The study week, 2024-03-04 00:00 to 2024-03-11 00:00 UTC, epoch milliseconds.
STUDY_WEEK_START_MS = 1_709_510_400_000
STUDY_WEEK_END_MS = 1_710_115_200_000


def window_start(ms: Column, size_ms: int = TWENTY_MINUTES_MS) -> Column:
    """Start of the fixed window holding ``ms`` (negative times included)."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("long"))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int"))
