"""Hot keys: one location with a third of all trips, one message re-sent a third of the time.

The records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from curbside.operators import decoding, popularity, ranking
from curbside.operators.redelivery import first_copies
from tests.conftest import rows_of

UTC = dt.timezone.utc


def _records(spark):
    start = dt.datetime(2023, 3, 6, tzinfo=UTC)
    rows, offset = [], 0
    for i in range(3000):
        loc = 161 if i % 3 == 0 else (i % 50) + 1
        value = json.dumps({"pickup_location_id": loc, "n": i})
        rows.append(("fhv-trips", i % 4, offset, start + dt.timedelta(seconds=i), value))
        offset += 1
    copy = json.dumps({"pickup_location_id": 7, "n": "copy"})
    for j in range(1500):   # one message sent 1,500 times: a third of all records
        rows.append(("fhv-trips", 0, offset, start + dt.timedelta(seconds=j), copy))
        offset += 1
    return spark.createDataFrame(
        [(t, p, o, ts, 0, None, bytearray(v.encode())) for t, p, o, ts, v in rows],
        "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
        "key binary, value binary").repartition(6)


def test_hot_location_counts_are_whole(spark):
    records = _records(spark)
    counts = popularity.window_counts(decoding.trip_arrivals(records), "arrival_ts", "60 minutes")
    got = Counter()
    for r in counts.collect():
        got[r["pickup_location_id"]] += r["pickup_count"]
    assert got[161] == 1000 and got[7] == 1500 + sum(1 for i in range(3000)
                                                     if i % 3 and (i % 50) + 1 == 7)
    assert sum(got.values()) == 4500
    best = rows_of(ranking.busiest(counts))
    assert {r[2] for r in best} <= {7, 161}


def test_copies_collapse_to_the_first(spark):
    records = _records(spark)
    firsts = first_copies(records)
    assert firsts.count() == 3001
    copy = firsts.where("value = cast('{\"pickup_location_id\": 7, \"n\": \"copy\"}' as binary)")
    row = copy.collect()[0]
    assert row["offset"] == 3000
    assert row["timestamp"] == dt.datetime(2023, 3, 6, tzinfo=UTC).astimezone().replace(tzinfo=None)
