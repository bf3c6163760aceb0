"""The eleven-message golden fixture, through batch operators and streaming stages.

Made-up trip messages with hand-picked arrival times on 2019-01-01 UTC; each
probes one window rule (inclusive start, exclusive end, duplicates, NULL
location, cascade placement, ties).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from curbside.operators import decoding, popularity, ranking
from curbside.streaming import jobs, sql_stages
from tests.conftest import rows_of

UTC = dt.timezone.utc
# (feed, arrival time, location)
GOLDEN = [
    ("fhv", "00:00:00", 7), ("green", "00:01:00", 7), ("green", "00:01:00", 7),
    ("fhv", "00:02:59.999", 7), ("fhv", "00:03:00", 7), ("green", "00:04:00", 9),
    ("fhv", "00:19:00", 9), ("green", "00:19:30", 9), ("fhv", "00:55:00", 9),
    ("fhv", "00:56:00", None), ("green", "01:05:00", 7),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2019-01-01T{text}").replace(tzinfo=UTC)


def _records(spark):
    rows = []
    for i, (feed, at, loc) in enumerate(GOLDEN):
        value = json.dumps({"pickup_location_id": loc, "pickup_datetime": "2019-01-01T00:00:00"})
        rows.append((f"{feed}-trips", 0, i, _ts(at), 0, None, bytearray(value.encode())))
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int, key binary, "
                                       "value binary")


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    _records(spark).coalesce(1).write.parquet(f"{folder}/trip_messages.parquet")
    return folder


def _hm(v: dt.datetime) -> str:
    return v.strftime("%H:%M")


def _by_window(rows, start_idx, loc_idx, count_idx):
    out: dict[str, dict] = {}
    for r in rows:
        out.setdefault(_hm(r[start_idx]), {})[r[loc_idx]] = r[count_idx]
    return out


A1_3 = {"00:00": {7: 4}, "00:03": {7: 1, 9: 1}, "00:18": {9: 2}, "00:54": {9: 1, None: 1},
        "01:03": {7: 1}}
A1_10 = {"00:00": {7: 5, 9: 1}, "00:10": {9: 2}, "00:50": {9: 1, None: 1}, "01:00": {7: 1}}
A3_3_20 = {"00:00": {7: 5, 9: 1}, "00:20": {9: 2}, "00:40": {9: 1, None: 1}, "01:00": {7: 1}}
A3_10_60 = {"00:00": {7: 5, 9: 3}, "01:00": {7: 1, 9: 1, None: 1}}
A3_NESTED = {"00:00": {7: 5, 9: 4, None: 1}, "01:00": {7: 1}}
W1_30 = {"00:00": {7: 5, 9: 3}, "00:30": {9: 1, None: 1}, "01:00": {7: 1}}
K1_30 = {"00:00": {7: 5}, "00:30": {9: 1}, "01:00": {7: 1}}


def test_batch_window_counts(spark):
    trips = decoding.trip_arrivals(_records(spark))
    got3 = rows_of(popularity.window_counts(trips, "arrival_ts", "3 minutes"))
    got10 = rows_of(popularity.window_counts(trips, "arrival_ts", "10 minutes"))
    assert _by_window(got3, 0, 2, 3) == A1_3
    assert _by_window(got10, 0, 2, 3) == A1_10
    assert all(r[1] - r[0] == dt.timedelta(minutes=10) for r in got10)


def test_batch_rollups(spark):
    trips = decoding.trip_arrivals(_records(spark))
    cascade = rows_of(popularity.rollup_counts(trips, "arrival_ts", "3 minutes", "20 minutes"))
    hourly = rows_of(popularity.rollup_counts(trips, "arrival_ts", "10 minutes", "60 minutes"))
    nested = rows_of(popularity.rollup_counts(trips, "arrival_ts", "10 minutes", "60 minutes",
                                              place="start"))
    assert _by_window(cascade, 2, 0, 1) == A3_3_20
    assert _by_window(hourly, 2, 0, 1) == A3_10_60
    assert _by_window(nested, 2, 0, 1) == A3_NESTED


def test_batch_rankings_and_totals(spark):
    trips = decoding.trip_arrivals(_records(spark))
    counts = popularity.window_counts(trips, "arrival_ts", "30 minutes")
    as_written = rows_of(ranking.rank_within(counts, ["window_start", "pickup_location_id"]))
    busiest = rows_of(ranking.busiest(counts))
    assert _by_window(as_written, 0, 2, 3) == W1_30
    assert _by_window(busiest, 0, 2, 3) == K1_30
    totals = {r[0]: r[1] for r in popularity.location_totals(
        trips.groupBy("pickup_location_id").count().withColumnRenamed("count", "pickup_count"))
        .collect()}
    assert totals == {7: 6, 9: 4, None: 1}


def test_stream_counts_close_last_window(spark, golden_dir):
    got = rows_of(jobs.stream_popularity_10m(spark, golden_dir))
    assert _by_window(got, 0, 2, 3) == A1_10


def test_stream_busiest(spark, golden_dir):
    got = rows_of(jobs.stream_busiest_location_30m(spark, golden_dir))
    assert _by_window(got, 0, 2, 3) == K1_30


def test_python_preset_pipeline(spark, golden_dir):
    totals = {r[0]: r[1] for r in jobs.run_py_preset(spark, golden_dir).collect()}
    assert totals == {7: 6, 9: 4, None: 1}


def test_strict_batch_counts_on_clean_input(spark, golden_dir):
    from curbside.plans import trip_counts
    got = rows_of(trip_counts.sql_popularity_10m_batch(spark, golden_dir))
    assert _by_window(got, 0, 2, 3) == A1_10


def test_strict_stage_and_sql_preset_on_clean_input(spark, golden_dir):
    got = rows_of(sql_stages.sql_popularity_10m(spark, golden_dir))
    assert _by_window(got, 0, 2, 3) == A1_10
    sums = rows_of(sql_stages.run_sql_preset(spark, golden_dir))
    assert _by_window(sums, 2, 0, 1) == A3_10_60


def test_strict_stage_fails_naming_the_message(spark, tmp_path):
    folder = str(tmp_path / "bad")
    # A made-up message whose location is text: strict decoding must reject it.
    rows = [("fhv-trips", 0, 0, _ts("00:00:00"), 0, None, bytearray(b'{"pickup_location_id": 1}')),
            ("fhv-trips", 0, 1, _ts("00:01:00"), 0, None, bytearray(b'{"pickup_location_id": "x"}'))]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                "timestampType int, key binary, value binary") \
        .write.parquet(f"{folder}/trip_messages.parquet")
    with pytest.raises(Exception, match="fhv-trips/0@1: bad_location"):
        sql_stages.sql_popularity_10m(spark, folder, quarantine=False)
