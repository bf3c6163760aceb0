"""Replays read in several micro-batches lose nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.plans import trip_counts
from curbside.schemas import TRIP_TOPICS
from curbside.sources.topics import FileTopics
from curbside.streaming import jobs
from curbside.streaming.presets import PYTHON_PRESET, start_preset
from curbside.streaming.runner import run_to_end
from tests.conftest import rows_of


def split_topics(spark, small_dir, run) -> FileTopics:
    """The recorded trips in five files by arrival, one read per micro-batch."""
    records = spark.read.parquet(f"{small_dir}/trip_messages.parquet")
    folder = run.path("recorded")
    cuts = records.approxQuantile("offset", [0.2, 0.4, 0.6, 0.8], 0.0)
    for low, high in zip([-1, *cuts], [*cuts, 1 << 40], strict=True):
        (records.where((F.col("offset") > low) & (F.col("offset") <= high)).coalesce(1)
         .write.mode("append").parquet(folder))
    return FileTopics(dict.fromkeys(TRIP_TOPICS, folder), root=run.path("topics"), files_per_batch=1)


def test_counts_in_several_batches_equal_the_batch_counts(spark, small_dir):
    run = jobs.Run(spark, "several-batches")
    store = split_topics(spark, small_dir, run)
    stage = jobs.start_count_stage(run.session, store, run, "10 minutes")
    run_to_end(spark, [stage])
    assert sum(p["numInputRows"] > 1 for p in stage.query.recentProgress) >= 4
    assert rows_of(jobs.read_counts_topic(spark, store)) == rows_of(
        trip_counts.popularity_10m(spark, small_dir))


def test_preset_in_several_batches_sums_every_trip(spark, small_dir):
    run = jobs.Run(spark, "several-batches-preset")
    store = split_topics(spark, small_dir, run)
    run_to_end(spark, start_preset(run.session, store, run, PYTHON_PRESET))
    assert rows_of(jobs.read_sums_topic(spark, store)) == rows_of(
        trip_counts.rollup_3m_20m_cascade(spark, small_dir).select(jobs.SUM_COLUMNS))


def test_a_live_preset_needs_a_fixed_folder(spark, small_dir):
    run = jobs.Run(spark, "live")
    with pytest.raises(ValueError, match="fixed folder"):
        start_preset(run.session, FileTopics(root=run.path("topics")), run, PYTHON_PRESET, bounded=False)
