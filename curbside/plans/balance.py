"""Vehicles leaving and reaching each location, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.rows import keep_rows
from curbside.functions.text import parse_datetime, parse_int
from curbside.plans.ingest_sql import TRIP_ENDS_SQL
from curbside.sources.tables import FHV_TRIP_ROWS, GREEN_TRIP_ROWS, read_table

# Where a feed's lines say when and where trips begin and end.
TRIP_ENDS = {
    FHV_TRIP_ROWS: ("pickup_datetime", "PUlocationID", "dropOff_datetime", "DOlocationID"),
    GREEN_TRIP_ROWS: ("lpep_pickup_datetime", "PULocationID", "lpep_dropoff_datetime", "DOLocationID"),
}

HOURLY_BALANCE_SQL = f"""WITH trips AS ({TRIP_ENDS_SQL}), ends AS (
  SELECT date_trunc('hour', left_at) AS hour_start, left_from AS location_id, 1 AS l, 0 AS r FROM trips
  UNION ALL SELECT date_trunc('hour', reached_at), reached, 0, 1 FROM trips
), hourly AS (
  SELECT hour_start, location_id, CAST(sum(l) AS BIGINT) AS pickup_count,
         CAST(sum(r) AS BIGINT) AS dropoff_count
  FROM ends GROUP BY ALL
)
SELECT *, CAST(sum(dropoff_count - pickup_count) OVER (PARTITION BY location_id ORDER BY hour_start)
               AS BIGINT) AS balance FROM hourly"""


def trip_ends(rows: DataFrame, left_at: str, left_from: str, reached_at: str, reached: str) -> DataFrame:
    """Time and place at both ends of the trips whose line states all four."""
    columns = {"left_at": parse_datetime(left_at), "left_from": parse_int(left_from),
               "reached_at": parse_datetime(reached_at), "reached": parse_int(reached)}
    complete = F.lit(True)
    for name in columns:
        complete = complete & F.col(name).isNotNull()
    return keep_rows(rows, columns, complete)


def vehicle_balance(trips: DataFrame) -> DataFrame:
    """Pickups and drop-offs per hour and location, and their difference up to that hour."""
    def end(time: str, place: str, pickups: int):
        return F.struct(F.date_trunc("hour", time).cast("timestamp_ntz").alias("hour_start"),
                        F.col(place).alias("location_id"), F.lit(pickups).alias("pickups"))

    ends = trips.select(F.explode(F.array(end("left_at", "left_from", 1), end("reached_at", "reached", 0)))
                        .alias("e")).select("e.*")
    hourly = ends.groupBy("hour_start", "location_id").agg(
        F.sum(F.col("pickups").cast("long")).alias("pickup_count"),
        F.sum((1 - F.col("pickups")).cast("long")).alias("dropoff_count"))
    so_far = Window.partitionBy("location_id").orderBy("hour_start")
    return hourly.withColumn("balance", F.sum(F.col("dropoff_count") - F.col("pickup_count")).over(so_far))


def hourly_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance over the lines of both feeds."""
    fhv, green = (trip_ends(read_table(spark, data_dir, t), *columns) for t, columns in TRIP_ENDS.items())
    return vehicle_balance(fhv.unionByName(green))
