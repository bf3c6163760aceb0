"""Jobs driven by the engine's clock, the late-trip report, the archive and the live view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curbside.plans import trip_counts
from curbside.plans.common import arrivals, data_topics
from curbside.schemas import TRIP_TOPICS
from curbside.sources.topics import FileTopics
from curbside.streaming import archive, jobs
from curbside.streaming.runner import drain, run_to_end
from tests.conftest import rows_of, sql_rows


def test_processing_time_counts_every_trip_while_it_runs(spark, small_dir):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    counts = jobs.processing_time_popularity(spark, small_dir).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert sum(r.pickup_count for r in counts) == arrivals(spark, small_dir).count()
    assert all(r.window_end > before and r.window_start <= after for r in counts)


def test_idle_topics_still_close_every_window(spark, small_dir):
    assert rows_of(jobs.idle_window_close_live(spark, small_dir)) == rows_of(
        trip_counts.popularity_10m(spark, small_dir))


def test_late_report_covers_batches_that_the_query_has_forgotten(spark, small_dir, tmp_path):
    run = jobs.Run(spark, "late")
    run.session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    feed = str(tmp_path / "feed")
    records = spark.read.parquet(f"{small_dir}/trip_messages.parquet")
    store = FileTopics(dict.fromkeys(TRIP_TOPICS, feed), root=run.path("topics"))
    records.limit(0).write.parquet(feed)
    stage, late = jobs.start_late_pickup_counts(run.session, store, run, "1 hour")
    try:
        for part in range(4):
            records.where(F.col("offset") % 4 == part).write.mode("append").parquet(feed)
            drain(stage.query)
        report = late.report(spark, stage.query).collect()
        assert len(stage.query.recentProgress) < len(report)
        assert [r.batch_id for r in report] == list(range(len(report)))
        assert sum(r.input_rows for r in report) >= records.count()
        assert sum(r.rows_dropped for r in report) > 0
    finally:
        stage.query.stop()


def test_archive_reports_offsets_and_replaces_the_topics(spark, small_dir):
    assert rows_of(archive.archive_topics(spark, small_dir)) == sql_rows(
        small_dir, archive.ARCHIVED_OFFSETS_SQL)
    run = jobs.Run(spark, "archive-test")
    folder = run.path("archive")
    for _ in range(2):      # a restart archives nothing twice
        run_to_end(spark, [archive.start_archive(run.session, data_topics(small_dir), run, folder)])
    kept = FileTopics(dict.fromkeys(archive.ALL_TOPICS, folder)).read(spark, archive.ALL_TOPICS)
    assert rows_of(kept) == rows_of(data_topics(small_dir).read(spark, archive.ALL_TOPICS))


def test_missing_offsets_are_counted(spark):
    at = dt.datetime(2023, 3, 6)
    records = spark.createDataFrame([("t", 0, o, at) for o in (3, 4, 4, 8)],
                                    "topic string, partition int, offset bigint, timestamp timestamp")
    row = archive.offset_report(records).first()
    assert (row.message_count, row.first_offset, row.last_offset, row.missing_count) == (3, 3, 8, 3)
