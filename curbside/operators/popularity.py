"""Pickup counts per tumbling window and location, roll-ups and totals.

All counts are built with ``groupBy`` over a tumbling ``window``: Spark runs
a partial aggregation in every task before the shuffle, so a hot location
(one tenth of all trips, say) costs one partial row per task rather than a
skewed partition.  The number of output groups is bounded by windows times
locations, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.windows import window_end_utc, window_start_utc

LOCATION = "pickup_location_id"


def window_bounds(win: Column, instant: bool = True) -> list[Column]:
    """``window_start, window_end`` of a window struct, as UTC wall-clock NTZ."""
    if instant:
        return [window_start_utc(win).alias("window_start"),
                window_end_utc(win).alias("window_end")]
    return [win.getField("start").alias("window_start"),
            win.getField("end").alias("window_end")]


def window_counts(rows: DataFrame, time_col: str, size: str, keys=(LOCATION,),
                  instant: bool = True) -> DataFrame:
    """Rows per ``size`` window of ``time_col`` and ``keys``.

    ``instant`` says whether ``time_col`` is a TIMESTAMP (bounds are given as
    UTC wall-clock) or already a TIMESTAMP_NTZ.  Rows with a NULL time belong
    to no window.  A NULL key value is a group of its own.
    """
    win = F.window(time_col, size)
    counted = rows.groupBy(win.alias("_w"), *keys).agg(F.count(F.lit(1)).alias("pickup_count"))
    return counted.select(*window_bounds(F.col("_w"), instant), *keys, "pickup_count")


def window_sums(rows: DataFrame, time_col: str, size: str, value: str = "pickup_count",
                keys=(LOCATION,), instant: bool = True) -> DataFrame:
    """Sum of ``value`` per window and keys; NULLs ignored, NULL if all are NULL.

    Columns come in the sink order of the roll-up topic: keys, sum, bounds.
    """
    win = F.window(time_col, size)
    summed = rows.groupBy(win.alias("_w"), *keys).agg(F.sum(value).alias(value))
    return summed.select(*keys, value, *window_bounds(F.col("_w"), instant))


def cascade_window(ts: Column, inner: str, outer: str, place: str = "end") -> Column:
    """The outer window a row lands in after passing through an inner window.

    A first stage counts rows per ``inner`` window; a second stage puts each
    first-stage row into the ``outer`` window containing its window end
    (``place="end"``: a clock-driven engine emits the row at that moment) or
    its window start (``place="start"``: the row stays in the outer window
    holding its own window).  Both are functions of the row's time, so the
    two stages collapse into one aggregation and a single shuffle.
    """
    inner_win = F.window(ts, inner)
    anchor = inner_win.getField("end") if place == "end" else inner_win.getField("start")
    return F.window(anchor, outer)


def rollup_counts(rows: DataFrame, time_col: str, inner: str, outer: str,
                  place: str = "end") -> DataFrame:
    """Two-stage count: per ``outer`` window (reached through ``inner``) and location.

    Columns in the roll-up sink order: location, sum, window bounds.
    """
    win = cascade_window(F.col(time_col), inner, outer, place)
    summed = rows.groupBy(win.alias("_w"), LOCATION).agg(F.count(F.lit(1)).alias("pickup_count"))
    return summed.select(LOCATION, "pickup_count", *window_bounds(F.col("_w"), True))


def location_totals(rows: DataFrame, value: str = "pickup_count") -> DataFrame:
    """Total per location over all rows; NULLs ignored, NULL if all are NULL."""
    return rows.groupBy(LOCATION).agg(F.sum(value).alias("total_pickup_count"))


def daily_counts(rows: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Rows per UTC day and location."""
    return window_counts(rows, time_col, "1 day")
