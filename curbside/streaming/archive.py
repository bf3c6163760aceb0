"""An archive of topic messages that outlives the broker's retention.

Messages are stored unchanged, partitioned by topic and UTC day of their
timestamp.  ``MessageArchive`` reads it, and stands in for the topics in any batch job.

A live archive gathers many small files.  ``merge_days`` writes the messages of
finished days anew, in files of a sensible size next to the archive.  A merge counts
once all of it is written.  From then on a new reader takes those days from it, and
the rest from the small files.  Those stay where they are, so a reader that began
before goes on undisturbed, and an interrupted merge is as if it had not begun.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.windows import instant_to_utc_wall_clock
from curbside.plans.common import data_topics
from curbside.schemas import COUNTS_TOPIC, SUMS_TOPIC, TOPIC_RECORD_SCHEMA, TRIP_TOPICS
from curbside.sources import fs
from curbside.sources.topics import FileTopics, TopicStore, union_all
from curbside.streaming.jobs import Run
from curbside.streaming.runner import Stage, run_to_end

ALL_TOPICS = (*TRIP_TOPICS, COUNTS_TOPIC, SUMS_TOPIC)

ARCHIVED_OFFSETS_SQL = """WITH messages AS (
  SELECT * FROM trip_messages UNION ALL SELECT * FROM pickup_count_messages
  UNION ALL SELECT * FROM pickup_sum_messages
)
SELECT topic, "partition", count(DISTINCT "offset") AS message_count,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_count,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM messages GROUP BY ALL"""


# All of these days are small enough for a single file.
MERGED_DAYS_SQL = """WITH messages AS (
  SELECT * FROM trip_messages UNION ALL SELECT * FROM pickup_count_messages
  UNION ALL SELECT * FROM pickup_sum_messages
)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS message_count,
       CAST(1 AS BIGINT) AS file_count
FROM messages GROUP BY ALL"""

FILE_BYTES = 128 << 20
STORED_SCHEMA = T.StructType([*TOPIC_RECORD_SCHEMA.fields, T.StructField("day", T.DateType())])


def topic_day() -> Column:
    """The folder of a topic's day, ``topic=<topic>/day=<day>``."""
    return F.concat(F.lit("topic="), F.col("topic"), F.lit("/day="), F.col("day").cast("string"))


class MessageArchive(TopicStore):
    """Archived messages, each found once, be its day merged or not."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.merges = f"{self.folder}-merged"

    def days(self, spark: SparkSession, folder: str | None = None) -> list[str]:
        """The archived days of all topics, as ``topic=<topic>/day=<day>``."""
        folder = folder or self.folder
        return [f"{topic}/{day}" for topic in fs.list_names(spark, folder) if topic.startswith("topic=")
                for day in fs.list_names(spark, f"{folder}/{topic}") if day.startswith("day=")]

    def merged_days(self, spark: SparkSession) -> dict[str, str]:
        """Merged days, and the complete merge that holds each."""
        found: dict[str, str] = {}
        for name in fs.list_names(spark, self.merges):
            merge = f"{self.merges}/{name}"
            if fs.exists(spark, f"{merge}/_SUCCESS"):
                found = dict.fromkeys(self.days(spark, merge), merge) | found
        return found

    def stored(self, spark: SparkSession) -> DataFrame:
        """All messages with the ``day`` and the ``file`` in which a reader finds them."""
        merged = self.merged_days(spark)
        parts = [_rows(spark, self.folder).where(~topic_day().isin(list(merged)))]
        for merge in sorted(set(merged.values())):
            own = [day for day, holder in merged.items() if holder == merge]
            parts.append(_rows(spark, merge).where(topic_day().isin(own)))
        return union_all(parts)

    def read(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        return (self.stored(spark).where(F.col("topic").isin(list(topics)))
                .select(TOPIC_RECORD_SCHEMA.names))


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(folder).select(
        *STORED_SCHEMA.names, F.col("_metadata.file_path").alias("file"))


def merge_days(spark: SparkSession, archive: MessageArchive, before: dt.date | None = None,
               file_bytes: int = FILE_BYTES) -> int:
    """Write the days not yet merged anew, each in as few files as ``file_bytes`` allows.

    A day must be finished: messages that are archived for it later are not
    found any more.  ``before`` leaves out that day and all later ones.  Returns the number of
    topic days merged.
    """
    merged, parts, files = archive.merged_days(spark), [], 0
    for day in archive.days(spark):
        if day not in merged and (before is None or day.rsplit("=", 1)[1] < before.isoformat()):
            needed = max(1, -(-fs.size_of(spark, f"{archive.folder}/{day}") // file_bytes))
            parts.append((day, files, needed))
            files += needed
    if not parts:
        return 0
    plan = spark.createDataFrame(parts, "topic_day string, first_file int, files int")
    rows = _rows(spark, archive.folder).drop("file").where(topic_day().isin([day for day, _, _ in parts]))
    place = F.col("first_file") + F.pmod(F.xxhash64("partition", "offset"), F.col("files"))
    (rows.withColumn("topic_day", topic_day()).join(F.broadcast(plan), "topic_day")
     .withColumn("place", place.cast("int")).repartitionById(files, "place")
     .select(*STORED_SCHEMA.names).sortWithinPartitions("topic", "day", "partition", "offset")
     .write.partitionBy("topic", "day").parquet(f"{archive.merges}/{uuid.uuid4().hex}"))
    return len(parts)


def merged_archive_report(spark: SparkSession, archive: MessageArchive) -> DataFrame:
    """Merge an archive of finished days; messages and files per topic and day, as a reader finds them."""
    merge_days(spark, archive)
    return archive.stored(spark).groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("message_count"), F.count_distinct("file").alias("file_count"))


def start_archive(spark: SparkSession, store: TopicStore, run: Run, folder: str,
                  topics: Iterable[str] = ALL_TOPICS) -> Stage:
    """Copy every message of ``topics`` into the archive, each once, from the earliest on."""
    records = store.read_stream(spark, topics)
    day = F.to_date(instant_to_utc_wall_clock(F.col("timestamp")))
    query = (records.withColumn("day", day).writeStream.format("parquet")
             .partitionBy("topic", "day").option("path", folder)
             .option("checkpointLocation", run.checkpoint("archive")).start())
    return Stage(query)


def offset_report(records: DataFrame) -> DataFrame:
    """Messages per topic partition, and the offsets missing between the first and the last."""
    offsets = records.groupBy("topic", "partition", "offset").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    found = offsets.groupBy("topic", "partition").agg(
        F.count("offset").alias("message_count"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.min("_first").alias("first_timestamp"),
        F.max("_last").alias("last_timestamp"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("message_count")
    return found.select("topic", "partition", "message_count", "first_offset", "last_offset",
                        missing.alias("missing_count"), "first_timestamp", "last_timestamp")


def archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the trip and result topics, and report what the archive holds and lacks."""
    run = Run(spark, "archive")
    folder = run.path("archive")
    run_to_end(spark, [start_archive(run.session, data_topics(data_dir), run, folder)])
    return offset_report(FileTopics(dict.fromkeys(ALL_TOPICS, folder)).read(spark, ALL_TOPICS))
