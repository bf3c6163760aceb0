"""Edge cases of small helpers: ranking keys, file globs, window bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curbside.functions.windows import instant_to_utc_wall_clock, utc_wall_clock_to_instant
from curbside.operators.ranking import busiest, rank_key, unpack_rank_key
from curbside.sources.fs import exact_glob


def test_rank_key_round_trips_and_orders(spark):
    rows = [(5, 1), (5, -3), (5, None), (5, 2147483647), (5, -2147483648), (0, 7), (9, None)]
    df = spark.createDataFrame(rows, "pickup_count bigint, pickup_location_id int")
    location, count = unpack_rank_key(rank_key(F.col("pickup_count"), F.col("pickup_location_id")))
    back = [tuple(r) for r in df.select(count, location).collect()]
    assert back == [(c, loc) for c, loc in rows]
    ordered = [tuple(r) for r in df.orderBy(
        rank_key(F.col("pickup_count"), F.col("pickup_location_id")).desc())
        .select("pickup_count", "pickup_location_id").collect()]
    # Higher count first; then lower id; NULL after every id.
    assert ordered == [(9, None), (5, -2147483648), (5, -3), (5, 1), (5, 2147483647),
                       (5, None), (0, 7)]


def test_busiest_breaks_ties_by_lowest_id_null_last(spark):
    rows = [("w1", 3, None), ("w1", 3, 20), ("w1", 3, 10), ("w2", 1, None), ("w3", 2, None),
            ("w3", 1, 4)]
    df = spark.createDataFrame(rows, "window_start string, pickup_count bigint, "
                                     "pickup_location_id int")
    got = {r[0]: (r[1], r[2]) for r in busiest(df, window_keys=("window_start",)).collect()}
    assert got == {"w1": (10, 3), "w2": (None, 1), "w3": (None, 2)}


def test_exact_glob_matches_only_the_file():
    assert exact_glob("/data/sf0.1/trip_messages.parquet") == "/data/sf0.1/trip_messages.parque[t]"
    assert exact_glob("/d/a[1]{x}.parquet") == "/d/a\\[1\\]\\{x\\}.parque[t]"


def test_wall_clock_conversions_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        instant = dt.datetime(2023, 3, 6, 0, 10, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(instant,)], "ts timestamp")
        row = df.select(instant_to_utc_wall_clock(F.col("ts")).alias("ntz"),
                        F.unix_micros(utc_wall_clock_to_instant(
                            instant_to_utc_wall_clock(F.col("ts")))).alias("us")).first()
        assert row["ntz"] == dt.datetime(2023, 3, 6, 0, 10)
        assert row["us"] == int(instant.timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
