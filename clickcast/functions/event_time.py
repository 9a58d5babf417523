"""Event times of impressions, which arrive in epoch seconds or, by some senders, in milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Smaller timestamps are seconds; as seconds, this one lies beyond the year 5000.
MILLISECONDS_FROM = 100_000_000_000


def event_millis(timestamp: str = "timestamp") -> Column:
    """Epoch milliseconds; null stays null."""
    t = F.col(timestamp)
    return F.when(t >= MILLISECONDS_FROM, t).otherwise(t * 1000)


def event_day(timestamp: str = "timestamp") -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(event_millis(timestamp) / 86_400_000).cast("int"))
