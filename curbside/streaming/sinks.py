"""Batch-wise sinks for streaming results that are updated, not appended.

Each micro-batch is written once, to a new attempt folder
``<prefix>=<batch id>/attempt=<id>``; the attempt counts once Spark has
marked it complete (``_SUCCESS``).  A batch replayed after a restart writes a
second attempt only if none completed, so a restarted query never doubles or
loses a batch.  The tables these sinks hold are small: one row per location.

Only the newest versions are kept: a sink deletes the older ones that it wrote
itself.  Those of a process that has ended stay, at most ``KEPT_VERSIONS``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources import fs

LOCATION = "pickup_location_id"
TOTALS_SCHEMA = "pickup_location_id INT, total_pickup_count BIGINT"
# A reader has this many further batches to finish with a version.
KEPT_VERSIONS = 10


class BatchFolders:
    """Write-once folders, one complete attempt per batch id."""

    def __init__(self, folder: str, prefix: str):
        self.folder = folder.rstrip("/")
        self.prefix = prefix
        self.written: list[str] = []

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.folder}/{self.prefix}={batch_id:012d}"

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.batch_dir(batch_id)}/attempt={uuid.uuid4().hex}"

    def retire_old(self, spark: SparkSession, newest: str) -> None:
        """Delete what this object wrote ``KEPT_VERSIONS`` or more batches before ``newest``."""
        self.written.append(newest)
        while len(self.written) > KEPT_VERSIONS:
            attempt = self.written.pop(0)
            fs.delete_dir(spark, attempt)
            batch_dir = attempt.rsplit("/", 1)[0]
            if not fs.list_names(spark, batch_dir):
                fs.delete_dir(spark, batch_dir)

    def committed(self, spark: SparkSession, batch_id: int) -> str | None:
        """The first complete attempt of a batch, if any."""
        base = self.batch_dir(batch_id)
        for name in fs.list_names(spark, base):
            if name.startswith("attempt=") and fs.exists(spark, f"{base}/{name}/_SUCCESS"):
                return f"{base}/{name}"
        return None

    def latest_committed(self, spark: SparkSession) -> str | None:
        """The newest batch with a complete attempt."""
        names = [n for n in fs.list_names(spark, self.folder) if n.startswith(self.prefix + "=")]
        for name in sorted(names, reverse=True):
            path = self.committed(spark, int(name.split("=", 1)[1]))
            if path:
                return path
        return None


class CsvSnapshots:
    """A full headerless CSV snapshot of a result table after every batch."""

    def __init__(self, folder: str):
        self.batches = BatchFolders(folder, "batch")

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.batches.committed(df.sparkSession, batch_id):
            return
        path = self.batches.new_attempt(batch_id)
        # Moves only the result rows into one task, not the work before them.
        df.repartition(1).write.option("header", "false").csv(path)
        self.batches.retire_old(df.sparkSession, path)

    def latest(self, spark: SparkSession, schema: str = TOTALS_SCHEMA) -> DataFrame:
        path = self.batches.latest_committed(spark)
        if path is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("header", "false").csv(path)


class VersionedTotals:
    """A totals table kept up to date by each batch of a stream.

    Version ``v`` is the table after batch ``v``, written next to the
    previous version; it becomes current once complete.  A batch whose
    version is already complete was applied before a restart and is skipped.
    ``changed_in`` is the batch in which a total last changed: the rows with the
    newest batch id are that batch's changes.
    """

    SCHEMA = TOTALS_SCHEMA + ", changed_in BIGINT"

    def __init__(self, folder: str):
        self.versions = BatchFolders(folder, "v")

    def _read(self, spark: SparkSession, path: str | None) -> DataFrame:
        if path is None:
            return spark.createDataFrame([], self.SCHEMA)
        return spark.read.schema(self.SCHEMA).parquet(path)

    def current(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.versions.latest_committed(spark))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of counts (``pickup_count``) to the totals."""
        added = batch.groupBy(LOCATION).agg(F.sum("pickup_count").alias("_new"))
        old, new = F.col("total_pickup_count"), F.col("_new")
        self._next_version(added, batch_id, F.coalesce(old + new, old, new))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Replace totals by those in a batch (``total_pickup_count``)."""
        self._next_version(batch.select(LOCATION, F.col("total_pickup_count").alias("_new")),
                           batch_id, F.col("_new"))

    def _next_version(self, batch: DataFrame, batch_id: int, total) -> None:
        spark = batch.sparkSession
        if self.versions.committed(spark, batch_id):
            return
        # Batch ids have no gaps, and each batch is complete before the next.
        before = self.versions.committed(spark, batch_id - 1) if batch_id else None
        old = self._read(spark, before).withColumnRenamed(LOCATION, "_loc")
        joined = old.join(batch.withColumn("_touched", F.lit(True)),
                          old["_loc"].eqNullSafe(batch[LOCATION]), "full_outer")
        touched = F.col("_touched").isNotNull()
        total = F.when(touched, total).otherwise(F.col("total_pickup_count"))
        changed = F.col("changed_in").isNull() | ~total.eqNullSafe(F.col("total_pickup_count"))
        path = self.versions.new_attempt(batch_id)
        joined.select(F.when(touched, F.col(LOCATION)).otherwise(F.col("_loc")).alias(LOCATION),
                      total.alias("total_pickup_count"),
                      F.when(changed, F.lit(batch_id)).otherwise(F.col("changed_in"))
                      .cast("bigint").alias("changed_in")).write.parquet(path)
        self.versions.retire_old(spark, path)
