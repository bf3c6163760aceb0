"""Delay reports from daily summaries against the exact delays."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from curbside.functions.windows import utc_wall_clock_to_instant
from curbside.operators.decoding import timed_trips
from curbside.plans import delays


def test_report_is_within_its_error(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/live_trip_messages.parquet")
    exact: dict[str, list[float]] = {}
    for r in timed_trips(records, keep=("topic", "timestamp")).select("topic", (F.unix_micros(
            "timestamp") - F.unix_micros(utc_wall_clock_to_instant(F.col("pickup_datetime")))).alias("d")).collect():
        exact.setdefault(r.topic, []).append(r.d / 1e6)
    report = delays.arrival_delay_report(spark, small_dir).orderBy("topic", "percent").collect()
    assert len(report) == len(exact) * len(delays.PERCENTS)
    for r in report:
        known = sorted(exact[r.topic])
        assert r.trip_count == len(known)
        assert bisect_right(known, r.delay_seconds) / len(known) >= (r.percent - 0.1) / 100
        assert bisect_left(known, r.delay_seconds) / len(known) <= (r.percent + 0.1) / 100


def test_summaries_of_parts_give_the_same_report(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/live_trip_messages.parquet")
    parts = [delays.delay_summaries(records.where(f"offset % 2 = {n}")) for n in (0, 1)]
    whole = delays.delay_report(delays.delay_summaries(records), [50]).orderBy("topic").collect()
    both = delays.delay_report(parts[0].unionByName(parts[1]), [50]).orderBy("topic").collect()
    assert [tuple(r) for r in both] == [tuple(r) for r in whole]
