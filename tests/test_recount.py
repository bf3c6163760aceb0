"""An archive of many days recounted: whole results, and a state that doesn't grow with the days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.functions.windows import day_of_instant_utc
from curbside.plans import trip_counts
from curbside.schemas import TRIP_TOPICS
from curbside.sources.topics import FileTopics
from curbside.streaming import backfill, jobs
from curbside.streaming.archive import MessageArchive
from tests.conftest import rows_of


@pytest.fixture
def archive(spark, small_dir, tmp_path) -> MessageArchive:
    records = spark.read.parquet(f"{small_dir}/trip_messages.parquet")
    (records.withColumn("day", day_of_instant_utc(F.col("timestamp"))).repartition(1)
     .write.partitionBy("topic", "day").parquet(f"{tmp_path}/archive"))
    return MessageArchive(f"{tmp_path}/archive")


def test_state_holds_one_day_at_most(spark, small_dir, archive, tmp_path):
    run = jobs.Run(spark, "recount", folder=f"{tmp_path}/run")
    results = FileTopics(root=run.path("topics"))
    stages = backfill.recount_archive(spark, archive, results, run, "3 minutes", "20 minutes")
    counts = trip_counts.popularity_3m(spark, small_dir)
    assert rows_of(jobs.read_counts_topic(spark, results)) == rows_of(counts.select(jobs.COUNT_COLUMNS))
    assert rows_of(jobs.read_sums_topic(spark, results)) == rows_of(
        trip_counts.rollup_3m_20m_cascade(spark, small_dir).select(jobs.SUM_COLUMNS))
    per_day = [r["count"] for r in counts.groupBy(F.to_date("window_start")).count().collect()]
    held = [s["numRowsTotal"] for p in stages[0].query.recentProgress for s in p["stateOperators"]]
    # A day's windows come to those of the last window of the day before.
    assert len(per_day) >= 7 and max(held) <= max(per_day) + 265 < sum(per_day) / 2


def test_a_stopped_recount_goes_on(spark, small_dir, archive, tmp_path, monkeypatch):
    run = jobs.Run(spark, "recount", folder=f"{tmp_path}/run")
    results = FileTopics(root=run.path("topics"))
    counted, count_day = [], backfill.Backfill.count_day

    def stops_on_the_third_day(self, session, day):
        if len(counted) == 2:
            raise InterruptedError(day)
        counted.append(day)
        count_day(self, session, day)

    with monkeypatch.context() as patched:
        patched.setattr(backfill.Backfill, "count_day", stops_on_the_third_day)
        with pytest.raises(InterruptedError):
            backfill.recount_archive(spark, archive, results, run, "10 minutes", "60 minutes")
    assert jobs.read_counts_topic(spark, results).count() > 0
    backfill.recount_archive(spark, archive, results, run, "10 minutes", "60 minutes")
    assert rows_of(jobs.read_sums_topic(spark, results)) == rows_of(
        trip_counts.rollup_10m_60m_cascade(spark, small_dir).select(jobs.SUM_COLUMNS))
