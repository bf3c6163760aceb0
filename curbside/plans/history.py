"""A lasting table of trips, loaded from delivered CSV files of both feeds.

Every load adds a folder with the converted lines of its files and a list of those
files.  A load counts once that list is complete.  What a file contains is decided by the
last load that lists it, so a file delivered again replaces its earlier lines, and
loading it twice or stopping half way changes nothing.  Readers are never disturbed,
since nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import cleaning
from curbside.schemas import CSV_SCHEMAS
from curbside.sources import fs
from curbside.sources.csv_files import read_csv

TRIP_SCHEMA = ("feed STRING, pickup_location_id INT, pickup_datetime TIMESTAMP_NTZ, "
               "dropoff_datetime TIMESTAMP_NTZ, dispatch_num STRING, affiliated_num STRING, "
               "vendor_id STRING, passenger_count INT, trip_distance DOUBLE, tip_amount DOUBLE, "
               "fare_amount DOUBLE")
TRIP_COLUMNS = [field.split()[0] for field in TRIP_SCHEMA.split(", ")]
QUARANTINE_SCHEMA = "location_text STRING, pickup_text STRING, failed_field STRING"
QUARANTINE_COLUMNS = ["feed", *(field.split()[0] for field in QUARANTINE_SCHEMA.split(", "))]
LINE_SCHEMA = f"load BIGINT, file STRING, {TRIP_SCHEMA}, {QUARANTINE_SCHEMA}"
FILE_KEY = ["load", "feed", "file"]


def _number(folder: str) -> int:
    """The number of the load in a folder."""
    return int(folder.rsplit("/", 1)[1].split("-")[0])


class TripHistory:
    """The table in a folder; one process at a time may load into it."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _loads(self, spark: SparkSession) -> list[str]:
        """Complete loads, oldest first."""
        return [f"{self.folder}/{name}" for name in fs.list_names(spark, self.folder)
                if fs.exists(spark, f"{self.folder}/{name}/files/_SUCCESS")]

    def load(self, spark: SparkSession, feed: str, path: str) -> None:
        """Take in the files of one feed that lie in a folder."""
        loads = self._loads(spark)
        number = 1 + max(map(_number, loads), default=0)
        folder = f"{self.folder}/{number:012d}-{uuid.uuid4().hex}"
        lines = cleaning.convert(read_csv(spark, path, CSV_SCHEMAS[feed], "file"), feed, keep=("file",))
        # Only quarantined lines need their texts.
        texts = {name: F.when(F.col("failed_field").isNotNull(), F.col(name))
                 for name in ("location_text", "pickup_text")}
        named = lines.withColumns({"feed": F.lit(feed), "load": F.lit(number).cast("long"), **texts})
        absent = {name: F.lit(None).cast(kind) for name, kind in (f.split() for f in LINE_SCHEMA.split(", "))
                  if name not in named.columns}
        names = [f.split()[0] for f in LINE_SCHEMA.split(", ")]
        named.withColumns(absent).select(*names).write.parquet(f"{folder}/lines")
        # A file without any line that counts still replaces its earlier delivery.
        files = spark.read.format("binaryFile").load(path)
        files.select(F.lit(number).cast("long").alias("load"), F.lit(feed).alias("feed"),
                     F.col("_metadata.file_name").alias("file")).write.parquet(f"{folder}/files")

    def _lines(self, spark: SparkSession) -> DataFrame:
        """The lines of each file's last delivery."""
        loads = self._loads(spark)
        if not loads:
            return spark.createDataFrame([], LINE_SCHEMA)
        files = spark.read.schema("load BIGINT, feed STRING, file STRING").parquet(*[f"{f}/files" for f in loads])
        last = files.groupBy("feed", "file").agg(F.max("load").alias("load"))
        # Loads whose files have all been delivered again are not read.
        needed = {row["load"] for row in last.select("load").distinct().collect()}
        lines = spark.read.schema(LINE_SCHEMA).parquet(
            *[f"{f}/lines" for f in loads if _number(f) in needed or f == loads[-1]])
        return lines.join(last, FILE_KEY, "left_semi")

    def trips(self, spark: SparkSession) -> DataFrame:
        """All trips of both feeds; a column that a feed lacks is NULL."""
        return self._lines(spark).where(F.col("failed_field").isNull()).select(*TRIP_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Lines that have a location but fail conversion, and the first field that failed."""
        return self._lines(spark).where(F.col("failed_field").isNotNull()).select(*QUARANTINE_COLUMNS)
