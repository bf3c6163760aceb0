"""Time markers that advance a stage's event-time clock without data.

Spark closes a window when the watermark passes its end, and the watermark
moves only when rows arrive.  A clock-driven engine also closes windows when
input stops.  A ``Clock`` gives a stage that behaviour: its folder is read as
a second input of the stage, and a marker written there moves the watermark
as a record of that time would.  Markers are dropped right behind the
watermark, so they are never counted and leave nothing in the state.

* At the end of a bounded input (a replay, a backfill, an archive) a marker
  in the far future moves the watermark past every open window.
* On a live topic that has fallen silent, markers with the current time close
  the last windows (``runner.close_idle_windows``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import fs

# Later than any record time.
END_OF_INPUT = dt.datetime(3000, 1, 1, tzinfo=dt.timezone.utc)
CONTROL_SCHEMA = "marker_ts TIMESTAMP"


class Clock:
    """A folder of time markers for one stage."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The markers as a stream; Spark deletes each one once its batch is committed."""
        fs.make_dirs(spark, self.folder)
        return (spark.readStream.schema(CONTROL_SCHEMA).option("cleanSource", "delete")
                .parquet(self.folder))

    def advance(self, spark: SparkSession, to: dt.datetime = END_OF_INPUT) -> None:
        """Tell the stage that all records up to ``to`` have been read."""
        marker = spark.range(1).select(
            F.timestamp_micros(F.lit(int(to.timestamp() * 1_000_000))).alias("marker_ts"))
        marker.coalesce(1).write.mode("append").parquet(self.folder)


class Clocks:
    """The clocks of a stage that reads several tables, moved together."""

    def __init__(self, clocks: list[Clock]):
        self.clocks = clocks

    def advance(self, spark: SparkSession, to: dt.datetime = END_OF_INPUT) -> None:
        for clock in self.clocks:
            clock.advance(spark, to)


def with_clock(rows: DataFrame, time_col: str, lateness: str,
               markers: DataFrame | None = None) -> DataFrame:
    """``rows`` with a watermark on ``time_col`` that ``markers`` move as well."""
    if markers is None:
        return rows.withWatermark(time_col, lateness)
    empty = {c: F.lit(None).cast(t) for c, t in rows.dtypes if c != time_col}
    marked = markers.select(F.col("marker_ts").alias(time_col),
                            *[v.alias(c) for c, v in empty.items()], F.lit(False).alias("_is_row"))
    both = rows.withColumn("_is_row", F.lit(True)).unionByName(marked)
    # The condition names the watermarked column, which keeps Catalyst from
    # dropping the markers before the watermark has seen them.
    return (both.withWatermark(time_col, lateness)
            .where(F.when(F.col("_is_row"), F.col(time_col)).isNotNull()).drop("_is_row"))
