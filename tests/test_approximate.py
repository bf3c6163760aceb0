"""Heavy hitters with a NULL location and a hot location, on made-up arrivals."""

import datetime as dt

from curbside.operators.approximate import heavy_hitters_per_day


def test_null_and_hot_locations_appear_once(spark):
    t = dt.datetime(2023, 3, 6, 12, tzinfo=dt.timezone.utc)
    rows = ([(t, None)] * 300 + [(t, 161)] * 400 + [(t, 7)] * 25 + [(t, 8)] * 5
            + [(t, i) for i in range(200, 470)])
    df = spark.createDataFrame(rows, "arrival_ts timestamp, pickup_location_id int")
    got = {r["pickup_location_id"]: r["approx_count"] for r in heavy_hitters_per_day(df).collect()}
    # 1000 arrivals: NULL 30%, 161 40%, 7 2.5% are reported; 8 (0.5%) and singletons are not.
    assert got == {None: 300, 161: 400, 7: 25}
