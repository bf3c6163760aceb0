"""Counts that come out early and are corrected by trips that were held back."""

from __future__ import annotations

import datetime as dt
import json

from curbside.schemas import FHV_TOPIC, TOPIC_RECORD_SCHEMA, TRIP_TOPICS
from curbside.sources.topics import FileTopics
from curbside.streaming import corrections, jobs
from curbside.streaming.runner import drain, run_to_end
from tests.conftest import rows_of

START = dt.datetime(2023, 3, 6, 8, tzinfo=dt.timezone.utc)


def send(spark, folder, trips: list[tuple[int, int]]) -> None:
    """Made-up trips from location 7: minutes of pickup and of arrival."""
    rows = [(FHV_TOPIC, 0, 0, START + dt.timedelta(minutes=arrival), 0, None, bytearray(json.dumps(
        {"pickup_location_id": 7, "pickup_datetime": f"{START + dt.timedelta(minutes=pickup):%Y-%m-%dT%H:%M:%S}"}
        ).encode())) for pickup, arrival in trips]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_first_counts_come_early_and_corrections_complete_them(spark, tmp_path):
    folder = str(tmp_path / "trips")

    def start():
        run = jobs.Run(spark, "live", folder=str(tmp_path / "run"))
        store = FileTopics(dict.fromkeys(TRIP_TOPICS, folder), root=run.path("topics"))
        return run, store, corrections.start_corrected_totals(store, run, lateness="5 minutes")

    def published():
        rows = store.read(spark, ["popular-pickup-location"]).collect()
        return sorted((r.timestamp.replace(tzinfo=None), json.loads(bytes(r.value))["first_count"],
                       json.loads(bytes(r.value))["pickup_count"]) for r in rows)

    # Two trips of the first window are in time, the third comes as it is published.
    send(spark, folder, [(1, 2), (9, 69), (5, 70), (200, 201)])
    run, store, live = start()
    for stage in live:
        drain(stage.query)
        drain(stage.query)
    eight = START.replace(tzinfo=None)
    assert published() == [(eight + dt.timedelta(minutes=70), 2, 2), (eight + dt.timedelta(minutes=80), 0, 1)]
    for stage in live:
        stage.query.stop()
    send(spark, folder, [(3, 500), (59, 501)])      # held back for hours
    run, store, live = start()
    run_to_end(spark, live)
    sums = {r.window_start.hour: (r.first_count, r.pickup_count)
            for r in corrections.present_sums(spark, store).collect()}
    assert sums == {8: (2, 5), 11: (1, 1)}
    assert rows_of(jobs.read_totals(spark, run)) == [(7, 6)]
