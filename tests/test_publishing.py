"""Publishing both feeds at once: a failure in either feed is reported."""

import gzip
import os

import pytest

from curbside.plans import ingest
from curbside.schemas import CSV_SCHEMAS
from curbside.sources.tables import read_table
from curbside.sources.topics import FileTopics
from curbside.streaming import jobs
from curbside.streaming.runner import run_to_end
from tests.conftest import rows_of


def test_a_failing_feed_is_reported(spark, small_dir, tmp_path):
    good = read_table(spark, small_dir, "fhv_trip_rows")
    broken = good.drop("PULocationID")      # green rows without the columns they need
    store = FileTopics(root=str(tmp_path))
    with pytest.raises(RuntimeError, match="green"):
        ingest.publish_feeds({"fhv": good, "green": broken}, store)
    # The healthy feed still published its trips.
    assert ingest.published_trips(spark, store, "fhv").count() > 0


def test_published_messages_keep_field_order_and_iso_times(spark, small_dir, tmp_path):
    import json
    import re
    store = FileTopics(root=str(tmp_path / "pub"))
    ingest.publish_feed(read_table(spark, small_dir, "green_trip_rows"), "green", store)
    records = store.read(spark, ["green-trips"]).select("key", "value").collect()
    assert records and all(r["key"] is None for r in records)
    order = ["pickup_location_id", "passenger_count", "vendor_id", "pickup_datetime",
             "dropoff_datetime", "trip_distance", "tip_amount", "fare_amount"]
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    for r in records:
        message = json.loads(bytes(r["value"]).decode(), object_pairs_hook=list)
        assert [k for k, _ in message] == order
        fields = dict(message)
        assert iso.match(fields["pickup_datetime"]) and iso.match(fields["dropoff_datetime"])
        assert isinstance(fields["trip_distance"], float)


def test_csv_files_of_each_feed_publish_in_batch_and_as_a_stream(spark, tmp_path):
    # Made-up lines: one good, one without a location, one with a bad time.
    lines = {"fhv": ["B1,2019-01-05 10:00:00,2019-01-05 10:20:00,7,8,,B2",
                     "B1,2019-01-05 10:00:00,2019-01-05 10:20:00,,8,,B2",
                     "B1,soon,2019-01-05 10:20:00,7,8,,B2"],
             "green": ["2,2019-01-05 11:00:00,2019-01-05 11:09:00,N,1,42,43,1,2.5,9,0,0,1,0,,0,10,1,1,0",
                       "2,2019-01-05 11:00:00,2019-01-05 11:09:00,N,1,,43,1,2.5,9,0,0,1,0,,0,10,1,1,0",
                       "2,soon,2019-01-05 11:09:00,N,1,42,43,1,2.5,9,0,0,1,0,,0,10,1,1,0"]}
    folders = {feed: str(tmp_path / feed) for feed in lines}
    for feed, folder in folders.items():
        os.mkdir(folder)
        with gzip.open(f"{folder}/trips.csv.gz", "wt") as f:
            f.write("\n".join([",".join(CSV_SCHEMAS[feed].names), *lines[feed]]) + "\n")
    run = jobs.Run(spark, "publish-both")
    store = FileTopics(root=run.path("topics"))
    run_to_end(spark, [jobs.start_publish_arriving_files(run.session, folders, store, run)])
    for feed, location in (("fhv", 7), ("green", 42)):
        streamed = rows_of(ingest.published_trips(spark, store, feed))
        assert streamed == rows_of(ingest.publish_csv_files(spark, folders[feed], feed))
        assert [r[0] for r in streamed] == [location]
        assert store.read(spark, [f"{feed}-trips-quarantine"]).count() == 1
