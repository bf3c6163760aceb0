"""Merging archived days: every reader finds each message once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside.functions.windows import day_of_instant_utc
from curbside.plans.common import data_topics
from curbside.streaming import archive
from tests.conftest import rows_of, sql_rows


@pytest.fixture
def small_files(spark, small_dir, tmp_path):
    """An archive with several files a day, and its messages."""
    messages = data_topics(small_dir).read(spark, archive.ALL_TOPICS)
    (messages.withColumn("day", day_of_instant_utc(F.col("timestamp"))).repartition(5)
     .write.partitionBy("topic", "day").parquet(str(tmp_path / "archive")))
    return archive.MessageArchive(str(tmp_path / "archive")), rows_of(messages)


def test_readers_find_each_message_once_before_during_and_after(spark, small_dir, small_files):
    kept, messages = small_files
    early_reader = kept.read(spark, archive.ALL_TOPICS)
    before = kept.stored(spark).select("file").distinct().count()
    # An interrupted merge has written files but is not complete.
    kept.stored(spark).drop("file").limit(50).write.partitionBy("topic", "day").parquet(f"{kept.merges}/0")
    (spark.sparkContext._jvm.java.io.File(f"{kept.merges}/0/_SUCCESS")).delete()
    first_days = archive.merge_days(spark, kept, before=dt.date(2023, 3, 8))
    assert rows_of(kept.read(spark, archive.ALL_TOPICS)) == messages      # some days merged
    report = archive.merged_archive_report(spark, kept)
    assert rows_of(report) == sql_rows(small_dir, archive.MERGED_DAYS_SQL)
    assert rows_of(kept.read(spark, archive.ALL_TOPICS)) == messages
    assert rows_of(early_reader) == messages
    assert 0 < first_days < report.count() < before
    assert archive.merge_days(spark, kept) == 0


def test_a_large_day_takes_several_files(spark, small_files):
    kept, messages = small_files
    archive.merge_days(spark, kept, file_bytes=8_000)
    files = kept.stored(spark).groupBy("topic", "day").agg(F.count_distinct("file").alias("n"))
    assert files.agg(F.max("n")).first()[0] > 1
    assert rows_of(kept.read(spark, archive.ALL_TOPICS)) == messages
