"""Forecast of hourly pickups per location, to send vehicles where they will be needed.

A location's expected pickups in an hour of the week follow from two sources:
its size times the share that this hour has of all locations' pickups, and its
own pickups in the same hour of past weeks.  The more of its own a location has,
the more they count (the mean of a Gamma-Poisson model).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators import cleaning
from curbside.operators.popularity import LOCATION
from curbside.sources.tables import FHV_TRIP_ROWS, GREEN_TRIP_ROWS, read_table

LEARN_FROM = dt.date(2019, 1, 1)
FORECAST_FROM = dt.date(2019, 1, 25)
# As many own pickups weigh as much as the hour's share among all locations.
OWN_PICKUPS_FOR_HALF = 10


def forecast_week(pickups: DataFrame, learn_from: dt.date, forecast_from: dt.date) -> DataFrame:
    """Actual and forecast pickups for each hour of a week and each known location.

    ``pickups`` has a ``pickup_location_id`` and a ``pickup_datetime`` per trip.
    Only pickups of the whole weeks between ``learn_from`` and ``forecast_from``
    influence the forecast; those of the week itself are returned beside it.  A
    location without any pickup between the two dates has no rows.
    """
    weeks = (forecast_from - learn_from).days // 7
    if weeks < 1:
        raise ValueError("a forecast needs at least one week to learn from")
    first, after = F.lit(forecast_from).cast("timestamp_ntz"), forecast_from + dt.timedelta(days=7)
    time, hour = F.col("pickup_datetime"), F.col("hour_start")
    hourly = (pickups.where((time >= F.lit(learn_from)) & (time < F.lit(after)))
              .groupBy(LOCATION, F.window(time, "1 hour").getField("start").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    # A location has one entry per hour of these few weeks, however many trips it has.
    by_location = (hourly.groupBy(LOCATION)
                   .agg(F.map_from_entries(F.collect_list(F.struct("hour_start", "n"))).alias("_n"),
                        F.min("hour_start").alias("_first")).where(F.col("_first") < first))

    def count_before(days: int):
        return F.coalesce(F.try_element_at("_n", hour - F.expr(f"INTERVAL {days} DAYS")), F.lit(0))

    hours = F.transform(F.sequence(F.lit(0), F.lit(7 * 24 - 1)),
                        lambda h: F.timestamp_add("HOUR", h, first))
    own = sum((count_before(7 * w) for w in range(2, weeks + 1)), count_before(7))
    rows = (by_location.select(LOCATION, "_n", F.explode(hours).alias("hour_start"))
            .select("hour_start", LOCATION, count_before(0).alias("pickup_count"), own.alias("_own")))
    this_hour = Window.partitionBy("hour_start")
    sized = rows.withColumn("_size", F.sum("_own").over(Window.partitionBy(LOCATION)))
    usual = F.col("_size") * F.sum("_own").over(this_hour) / F.sum("_size").over(this_hour) / weeks
    shape = F.lit(float(OWN_PICKUPS_FOR_HALF))
    expected = F.col("_usual") * (F.col("_own") + shape) / (F.col("_usual") * weeks + shape)
    return (sized.withColumn("_usual", F.when(F.col("_size") > 0, usual).otherwise(0.0))
            .select("hour_start", LOCATION, "pickup_count", expected.alias("predicted_count")))


def hourly_pickup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual pickups per location and hour, 25 to 31 January 2019."""
    fhv = cleaning.pickups(read_table(spark, data_dir, FHV_TRIP_ROWS), "fhv")
    green = cleaning.pickups(read_table(spark, data_dir, GREEN_TRIP_ROWS), "green")
    return forecast_week(fhv.unionByName(green), LEARN_FROM, FORECAST_FROM)
