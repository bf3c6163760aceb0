"""Named parquet tables inside a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FHV_TRIP_ROWS = "fhv_trip_rows"
GREEN_TRIP_ROWS = "green_trip_rows"
TRIP_MESSAGES = "trip_messages"
LIVE_TRIP_MESSAGES = "live_trip_messages"
PICKUP_COUNT_MESSAGES = "pickup_count_messages"
PICKUP_SUM_MESSAGES = "pickup_sum_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
