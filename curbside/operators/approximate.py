"""Approximate answers with bounded memory per group.

Both aggregates are mergeable sketches: each task builds a partial sketch per
group, and only sketches cross the shuffle, so memory per group stays fixed
however many messages a day or hour holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.windows import day_of_instant_utc, window_end_utc, window_start_utc

LOCATION = "pickup_location_id"


def approx_distinct_per_window(rows: DataFrame, time_col: str, size: str,
                               rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL locations per window (HyperLogLog++)."""
    win = F.window(time_col, size)
    return (rows.where(F.col(LOCATION).isNotNull())
            .groupBy(win.alias("_w"))
            .agg(F.approx_count_distinct(LOCATION, rsd).alias("approx_locations"))
            .select(window_start_utc(F.col("_w")).alias("window_start"),
                    window_end_utc(F.col("_w")).alias("window_end"),
                    F.col("approx_locations").cast("bigint").alias("approx_locations")))


def heavy_hitters_per_day(rows: DataFrame, time_col: str = "arrival_ts",
                          report_share: float = 0.015, max_items: int = 10000) -> DataFrame:
    """Locations holding at least ``report_share`` of a UTC day's messages.

    A frequent-items sketch (``approx_top_k``) tracks at most ``max_items``
    candidates per day; its count error is a small fraction of the day's
    total (well under 0.1% at the default size), so reporting at 1.5% keeps
    every location above 2% and none below 1%.  The NULL location is kept out
    of the sketch and counted exactly alongside, as its own candidate.
    """
    n_items = int(1 / report_share) + 1
    per_day = (rows.groupBy(day_of_instant_utc(F.col(time_col)).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col(LOCATION).isNull()).alias("n_null"),
                    F.expr(f"approx_top_k({LOCATION}, {n_items}, {max_items}) "
                           f"FILTER (WHERE {LOCATION} IS NOT NULL)").alias("top")))
    found = F.transform("top", lambda t: F.struct(
        t["item"].cast("int").alias(LOCATION), t["count"].cast("bigint").alias("approx_count")))
    null = F.array(F.struct(F.lit(None).cast("int").alias(LOCATION),
                            F.col("n_null").cast("bigint").alias("approx_count")))
    both = per_day.select("day", "n", F.inline(F.concat(F.coalesce(found, F.slice(null, 1, 0)), null)))
    return (both.where(F.col("approx_count") >= F.col("n") * F.lit(report_share))
            .where(F.col("approx_count") > 0)
            .select("day", LOCATION, "approx_count"))
