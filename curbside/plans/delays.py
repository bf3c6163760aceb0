"""How long after their pickup trips arrive, from daily summaries that can be combined.

A summary is a KLL quantile sketch per topic and UTC day of arrival.  Its size is fixed,
and merged sketches are as exact as one over all messages, so a report over any days
reads summaries alone.  It tells how long a live count must wait to have a wanted
share of the trips.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.windows import day_of_instant_utc, utc_wall_clock_to_instant
from curbside.operators import decoding
from curbside.runtime import new_run_dir
from curbside.schemas import TRIP_TOPICS
from curbside.sources.tables import LIVE_TRIP_MESSAGES, table_path
from curbside.sources.topics import FileTopics

# Keeps the rank error of a quantile near 0.02%; a sketch takes a few hundred kilobytes at most.
SKETCH_SIZE = 1 << 14
PERCENTS = (50, 90, 95, 98, 99)


def delay_summaries(records: DataFrame) -> DataFrame:
    """``topic, day, trip_count, delays``: a sketch of each day's delays in seconds."""
    trips = decoding.timed_trips(records, keep=("topic", "timestamp"))
    pickup = utc_wall_clock_to_instant(F.col("pickup_datetime"))
    delay = (F.unix_micros("timestamp") - F.unix_micros(pickup)) / 1e6
    return trips.groupBy("topic", day_of_instant_utc(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.kll_sketch_agg_double(delay, SKETCH_SIZE).alias("delays"))


def delay_report(summaries: DataFrame, percents: Iterable[int] = PERCENTS) -> DataFrame:
    """The delay within which each percentage of a topic's trips arrived."""
    topics = summaries.groupBy("topic").agg(F.sum("trip_count").alias("trip_count"),
                                            F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))
    found = [F.struct(F.lit(p).cast("int").alias("percent"), F.col("trip_count"),
                      F.kll_sketch_get_quantile_double("delays", F.lit(p / 100)).alias("delay_seconds"))
             for p in percents]
    return topics.select("topic", F.explode(F.array(*found)).alias("found")).select("topic", "found.*")


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of the live trip topics, kept as a table, and the report made from them."""
    topics = FileTopics(dict.fromkeys(TRIP_TOPICS, table_path(data_dir, LIVE_TRIP_MESSAGES)))
    folder = new_run_dir(spark, "delay-summaries")
    delay_summaries(topics.read(spark, TRIP_TOPICS)).write.parquet(folder)
    return delay_report(spark.read.parquet(folder))
