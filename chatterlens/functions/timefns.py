"""Event time, minute buckets and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Epoch seconds of the years 1 to 9999, which every reader of timestamps can show.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def event_time(created: Column | str) -> Column:
    """UTC instant ``created`` seconds after the epoch, on a 24-hour clock.

    A value outside the years 1 to 9999, such as one in milliseconds, gives null.
    """
    seconds = _col(created).cast("long")
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def floor_minute(ts: Column | str) -> Column:
    """The minute bucket of a time: seconds set to zero."""
    return F.date_trunc("minute", _col(ts))


def round_score(x: Column | str, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals, as the headline figure shows it."""
    return F.bround(_col(x).cast("double"), places)
