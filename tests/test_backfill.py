"""A live count that begins in the archive: no gap, no overlap, also after a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.functions.windows import day_of_instant_utc
from curbside.plans.trip_counts import TRIP_COUNTS_PER_10_MINUTES_SQL
from curbside.schemas import TRIP_TOPICS
from curbside.sources.topics import FileTopics
from curbside.streaming import backfill, jobs
from curbside.streaming.archive import MessageArchive
from curbside.streaming.runner import drain, run_to_end
from tests.conftest import rows_of, sql_rows


def split(spark, data_dir, folder, archived: float, begin: float):
    """Archive the first part of each partition; the topic begins elsewhere."""
    messages = spark.read.parquet(f"{data_dir}/live_trip_messages.parquet")
    last = messages.groupBy("topic", "partition").agg(F.max("offset").alias("last"))
    placed = messages.join(last, ["topic", "partition"]).withColumn("at", F.col("offset") / F.col("last"))
    (placed.where(F.col("at") <= archived).select(*messages.columns)
     .withColumn("day", day_of_instant_utc(F.col("timestamp")))
     .write.partitionBy("topic", "day").parquet(f"{folder}/archive"))
    placed.where(F.col("at") >= begin).select(*messages.columns).write.parquet(f"{folder}/topic")


def start(spark, folder):
    run = jobs.Run(spark, "backfill", folder=f"{folder}/run")
    store = FileTopics(dict.fromkeys(TRIP_TOPICS, f"{folder}/topic"), root=run.path("topics"))
    return store, backfill.start_counts_from_archive(
        run.session, MessageArchive(f"{folder}/archive"), store, store, run, "10 minutes")


def test_archive_and_topic_count_once_across_a_restart(spark, small_dir, tmp_path):
    split(spark, small_dir, tmp_path, archived=0.7, begin=0.5)
    store, counting = start(spark, tmp_path)
    days = counting.missing_days(spark)
    for day in days[:3]:
        counting.count_day(spark, day)
        drain(counting.stage.query)
    early = jobs.read_counts_topic(spark, store)
    assert early.count() > 0, "windows come out while the archive is being read"
    counting.stage.query.stop()
    store, counting = start(spark, tmp_path)
    assert counting.missing_days(spark) == days[3:]
    counting.finish(spark)
    run_to_end(spark, [counting.stage])
    live = TRIP_COUNTS_PER_10_MINUTES_SQL.replace("trip_messages", "live_trip_messages")
    assert rows_of(jobs.read_counts_topic(spark, store)) == sql_rows(small_dir, live)


def test_a_gap_is_named(spark, small_dir, tmp_path):
    split(spark, small_dir, tmp_path, archived=0.4, begin=0.6)
    with pytest.raises(ValueError, match="of fhv-trips/0 are neither in the archive nor in the topic"):
        start(spark, tmp_path)
