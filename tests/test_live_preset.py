"""Live presets: windows come out soon, the last ones without new records, and restarts resume."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from curbside.schemas import FHV_TOPIC, TOPIC_RECORD_SCHEMA, TRIP_TOPICS
from curbside.sources.topics import FileTopics
from curbside.streaming import jobs
from curbside.streaming.presets import PYTHON_PRESET, SQL_PRESET, serve, start_preset
from curbside.streaming.runner import close_idle_windows, drain
from tests.conftest import rows_of

START = dt.datetime(2023, 3, 6, 8, tzinfo=dt.timezone.utc)


def send(spark, folder: str, minutes: range) -> None:
    """One made-up trip from location 7 in each of these minutes."""
    value = bytearray(json.dumps({"pickup_location_id": 7}).encode())
    rows = [(FHV_TOPIC, 0, m, START + dt.timedelta(minutes=m), 0, None, value) for m in minutes]
    (spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1)
     .write.mode("append").parquet(folder))


def counted(spark, store) -> dict[int, int]:
    """Trips per counted window, by the minute in which the window starts."""
    rows = jobs.read_counts_topic(spark, store).collect()
    start = START.replace(tzinfo=None)
    found = {int((r.window_start - start).total_seconds() // 60): r.pickup_count for r in rows}
    assert len(found) == len(rows), "a window came out twice"
    return found


@pytest.mark.parametrize("drop_resent", [False, True])
def test_windows_close_in_time_and_a_restart_resumes(spark, tmp_path, drop_resent):
    trips = str(tmp_path / "trips")

    def start():
        run = jobs.Run(spark, "live", folder=str(tmp_path / "run"), state_on_disk=drop_resent)
        store = FileTopics(dict.fromkeys(TRIP_TOPICS, trips), root=run.path("topics"))
        live = start_preset(run.session, store, run, PYTHON_PRESET, bounded=False,
                            drop_resent=drop_resent)
        return run, store, live

    send(spark, trips, range(0, 11))
    run, store, live = start()
    try:
        for stage in live:
            drain(stage.query)
        # The newest trip is 10 minutes old, and windows wait one more minute.
        assert counted(spark, store) == {0: 3, 3: 3, 6: 3}
    finally:
        for stage in live:
            stage.query.stop()

    send(spark, trips, range(11, 14))
    run, store, live = start()
    try:
        close_idle_windows(spark, live)
        assert counted(spark, store) == {0: 3, 3: 3, 6: 3, 9: 3, 12: 2}
        assert rows_of(jobs.read_totals(spark, run)) == [(7, 14)]
        before = [s.query.lastProgress["batchId"] for s in live]
        close_idle_windows(spark, live)       # nothing is open, so nothing runs
        assert [s.query.lastProgress["batchId"] for s in live] == before
    finally:
        for stage in live:
            stage.query.stop()


def test_serving_ends_with_the_error_of_a_failed_query(spark, tmp_path):
    trips = str(tmp_path / "trips")
    send(spark, trips, range(0, 5))
    # Made-up text that strict decoding rejects.
    (spark.read.parquet(trips).limit(1).withColumn("value", F.lit("no json").cast("binary"))
     .write.mode("append").parquet(trips))
    store = FileTopics(dict.fromkeys(TRIP_TOPICS, trips), root=str(tmp_path / "topics"))
    with pytest.raises(StreamingQueryException, match="rejected message"):
        serve(spark, store, SQL_PRESET, str(tmp_path / "run"), quarantine=False)
