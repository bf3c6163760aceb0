"""The hourly forecast beats last week's pickups and never looks ahead."""

from __future__ import annotations

import datetime as dt

from curbside.operators import cleaning
from curbside.plans import forecast


def test_forecast_beats_the_week_before(spark, small_dir):
    rows = forecast.hourly_pickup_forecast(spark, small_dir).collect()
    pickups = (cleaning.pickups(spark.read.parquet(f"{small_dir}/fhv_trip_rows.parquet"), "fhv")
               .unionByName(cleaning.pickups(
                   spark.read.parquet(f"{small_dir}/green_trip_rows.parquet"), "green")))
    actual = {}
    for r in pickups.collect():
        key = r.pickup_location_id, r.pickup_datetime.replace(minute=0, second=0)
        actual[key] = actual.get(key, 0) + 1
    known = {location for location, hour in actual
             if dt.datetime(2019, 1, 1) <= hour < dt.datetime(2019, 1, 25)}
    assert len(rows) == len(known) * 7 * 24
    week = dt.timedelta(days=7)
    ours = before = 0.0
    for r in rows:
        assert r.pickup_count == actual.get((r.pickup_location_id, r.hour_start), 0)
        assert r.predicted_count >= 0
        ours += (r.predicted_count - r.pickup_count) ** 2
        before += (actual.get((r.pickup_location_id, r.hour_start - week), 0) - r.pickup_count) ** 2
    assert ours < before


def test_only_learning_days_influence_the_forecast(spark):
    times = [(1, dt.datetime(2019, 1, d, 9, 30)) for d in range(1, 25)] + [(2, dt.datetime(2019, 1, 2))]
    ahead = [(1, dt.datetime(2019, 1, 26, 9))] * 50 + [(3, dt.datetime(2019, 1, 26))]
    schema = "pickup_location_id int, pickup_datetime timestamp_ntz"

    def forecasts(rows):
        out = forecast.forecast_week(spark.createDataFrame(rows, schema), forecast.LEARN_FROM,
                                     forecast.FORECAST_FROM)
        return {(r.pickup_location_id, r.hour_start): r.predicted_count for r in out.collect()}

    assert forecasts(times) == forecasts(times + ahead)
    nine = dt.datetime(2019, 1, 25, 9)
    assert forecasts(times)[1, nine] > 0.9 and forecasts(times)[2, nine] == 0


def test_no_pickups_give_no_rows(spark):
    none = spark.createDataFrame([], "pickup_location_id int, pickup_datetime timestamp_ntz")
    assert forecast.forecast_week(none, forecast.LEARN_FROM, forecast.FORECAST_FROM).count() == 0
