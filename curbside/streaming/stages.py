"""Streaming stages: windowed counts in append mode.

Each window is emitted once, after the watermark (the latest record time
seen, minus ``lateness``) passes its end; records arriving later than that
are dropped and counted in the query's progress as
``numRowsDroppedByWatermark``.  State holds one row per open window and
location, so it is bounded by ``lateness`` and the number of locations, not
by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.messages import encode_json
from curbside.functions.windows import utc_wall_clock_to_instant
from curbside.operators.popularity import LOCATION, window_bounds, window_counts
from curbside.operators.ranking import rank_key, unpack_rank_key
from curbside.sources.topics import as_records
from curbside.streaming.control import with_clock

# Recorded files are read in any order, so a replay closes no window before its
# input has ended: state then holds one row per window and location of the input.
REPLAY_LATENESS = "36500 days"
# On live topics windows should come out soon after they close.
LIVE_LATENESS = "1 minute"
RESULT_DATETIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def counts_stage(rows: DataFrame, time_col: str, size: str, lateness: str = REPLAY_LATENESS,
                 markers: DataFrame | None = None, keys=(LOCATION,)) -> DataFrame:
    """Rows per window of ``time_col`` and ``keys``, each window emitted once."""
    return window_counts(with_clock(rows.select(time_col, *keys), time_col, lateness, markers),
                         time_col, size, keys)


def busiest_stage(rows: DataFrame, time_col: str, size: str,
                  lateness: str = REPLAY_LATENESS, markers: DataFrame | None = None) -> DataFrame:
    """The busiest location per window, as two chained stateful aggregations.

    The first counts per window and location; the second takes the maximum of
    the packed (count, tie-break) key per window, keyed by the first window's
    event time, so each window's winner is emitted once, when it closes.
    """
    counted = (with_clock(rows.select(time_col, LOCATION), time_col, lateness, markers)
               .groupBy(F.window(time_col, size).alias("_w"), LOCATION)
               .agg(F.count(F.lit(1)).alias("pickup_count")))
    best = (counted.groupBy(F.window(F.window_time("_w"), size).alias("_w2"))
            .agg(F.max(rank_key(F.col("pickup_count"), F.col(LOCATION))).alias("_best")))
    location, count = unpack_rank_key(F.col("_best"))
    return best.select(*window_bounds(F.col("_w2"), True), location.alias(LOCATION),
                       count.alias("pickup_count"))


def window_result_records(results: DataFrame, topic: str, columns: list[str]) -> DataFrame:
    """Window results as keyless JSON records stamped at their window end.

    A clock-driven engine emits a window's result when its end passes, so the
    record time is the window end: a downstream stage windowing on record
    time puts the result in the window containing that end.
    """
    return as_records(results, topic, encode_json(columns, RESULT_DATETIME_LAYOUT),
                      utc_wall_clock_to_instant(F.col("window_end")))
