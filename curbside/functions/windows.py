"""Tumbling windows and their bounds.

Windows are half-open, aligned to 1970-01-01 00:00 UTC, and computed on the
instant (epoch microseconds), so results do not depend on the session time
zone.  Bounds are returned as UTC wall-clock ``TIMESTAMP_NTZ`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def instant_to_utc_wall_clock(ts: Column) -> Column:
    """TIMESTAMP (an instant) -> TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def utc_wall_clock_to_instant(ntz: Column) -> Column:
    """TIMESTAMP_NTZ read as UTC wall-clock time -> TIMESTAMP (an instant)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz))


def tumbling(ts: Column | str, size: str) -> Column:
    """Spark's tumbling ``window`` struct over an instant or NTZ column."""
    return F.window(ts, size)


def window_start_utc(win: Column) -> Column:
    return instant_to_utc_wall_clock(win.getField("start"))


def window_end_utc(win: Column) -> Column:
    return instant_to_utc_wall_clock(win.getField("end"))


def day_of_instant_utc(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(instant_to_utc_wall_clock(ts))
