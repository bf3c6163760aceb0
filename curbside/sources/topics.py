"""Topics: ordered logs of keyless messages, in the Kafka record shape.

``KafkaTopics`` reads and writes a Kafka cluster through Spark's Kafka
connector.  ``FileTopics`` keeps topics as parquet record tables, which is how
replays, archives and tests feed the same jobs without a broker.  Both hand
back DataFrames with the columns ``topic, partition, offset, timestamp,
timestampType, key, value``, in batch or as a stream, so every operator works
unchanged on either.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.schemas import TOPIC_RECORD_SCHEMA
from curbside.sources import fs


def as_records(df: DataFrame, topic: str, value: Column, timestamp: Column) -> DataFrame:
    """Shape rows into keyless topic records (offsets are left to the store)."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        timestamp.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


class TopicStore:
    """Where topics live; subclasses read and write records."""

    def read(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        raise NotImplementedError

    def read_stream(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        raise NotImplementedError

    def write(self, records: DataFrame, topic: str) -> None:
        raise NotImplementedError

    def write_all(self, records: DataFrame, topics: list[str]) -> None:
        """Write records of several topics (the ``topic`` column) in one job."""
        raise NotImplementedError

    def write_stream_all(self, records: DataFrame, topics: list[str],
                         checkpoint: str) -> DataStreamWriter:
        """Write a stream of records of several topics in one query."""
        raise NotImplementedError

    def write_stream(self, records: DataFrame, topic: str, checkpoint: str) -> DataStreamWriter:
        raise NotImplementedError


class FileTopics(TopicStore):
    """Topics stored as parquet record tables.

    ``locations`` maps a topic to the file or folder holding its records; one
    location may hold several topics (the ``topic`` column tells them apart).
    Topics without a location are written to and read from ``root/<topic>``.
    ``files_per_batch`` bounds what a micro-batch of a stream reads.
    """

    def __init__(self, locations: dict[str, str] | None = None, root: str | None = None,
                 files_per_batch: int | None = None):
        self.locations = dict(locations or {})
        self.files_per_batch = files_per_batch
        self.root = root.rstrip("/") if root else None

    def location(self, topic: str) -> str:
        """Where a topic is read from: its mapped location, else its own folder."""
        if topic in self.locations:
            return self.locations[topic]
        return self.write_location(topic)

    def write_location(self, topic: str) -> str:
        """Where new records of a topic go: always a folder under ``root``.

        Mapped locations (recorded input tables) are only ever read.
        """
        if self.root is None:
            raise KeyError(f"no folder to write topic {topic!r} to")
        return f"{self.root}/{topic}"

    def _by_location(self, topics: Iterable[str]) -> dict[str, list[str]]:
        grouped: dict[str, list[str]] = {}
        for t in topics:
            grouped.setdefault(self.location(t), []).append(t)
        return grouped

    def read(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        # A location may hold several topics.
        parts = [spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(loc)
                 .where(F.col("topic").isin(names)).select(TOPIC_RECORD_SCHEMA.names)
                 for loc, names in self._by_location(topics).items()]
        return union_all(parts)

    def read_stream(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        parts = []
        for loc, names in self._by_location(topics).items():
            if self.root and loc == self.write_location(names[0]):
                fs.make_dirs(spark, loc)      # a reader may start before the first writer
            path = fs.exact_glob(loc) if fs.is_file(spark, loc) else loc
            reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
            if self.files_per_batch:
                reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
            parts.append(reader.parquet(path)
                         .where(F.col("topic").isin(names)))
        return union_all(parts)

    def write(self, records: DataFrame, topic: str) -> None:
        records.write.mode("append").parquet(self.write_location(topic))

    def share_folder(self, topics: list[str]) -> str:
        """Keep ``topics`` together in the first one's folder, as the ``*_all`` writers do.

        The tasks then write their rows as they come, without a sort by topic.
        """
        folder = self.write_location(topics[0])
        self.locations.update(dict.fromkeys(topics, folder))
        return folder

    def write_all(self, records: DataFrame, topics: list[str]) -> None:
        records.write.mode("append").parquet(self.share_folder(topics))

    def write_stream_all(self, records: DataFrame, topics: list[str],
                         checkpoint: str) -> DataStreamWriter:
        return (records.writeStream.format("parquet").outputMode("append")
                .option("path", self.share_folder(topics))
                .option("checkpointLocation", checkpoint))

    def write_stream(self, records: DataFrame, topic: str, checkpoint: str) -> DataStreamWriter:
        # The file sink commits each micro-batch through its metadata log, so a
        # restarted query never writes a batch twice.
        return (records.writeStream.format("parquet").outputMode("append")
                .option("path", self.write_location(topic))
                .option("checkpointLocation", checkpoint))


class KafkaTopics(TopicStore):
    """Topics on a Kafka cluster, read from the earliest offset."""

    def __init__(self, bootstrap_servers: str, options: dict[str, str] | None = None):
        self.bootstrap_servers = bootstrap_servers
        self.options = dict(options or {})

    def _reader(self, reader, topics: Iterable[str]):
        return (reader.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest")
                .options(**self.options))

    def read(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        return self._reader(spark.read, topics).option("endingOffsets", "latest").load()

    def read_stream(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        return self._reader(spark.readStream, topics).load()

    def write(self, records: DataFrame, topic: str) -> None:
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("topic", topic).save())

    def write_all(self, records: DataFrame, topics: list[str]) -> None:
        # The Kafka sink sends each row to the topic named in its topic column.
        (records.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers).save())

    def write_stream_all(self, records: DataFrame, topics: list[str],
                         checkpoint: str) -> DataStreamWriter:
        return (records.select("topic", "key", "value").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("checkpointLocation", checkpoint))

    def write_stream(self, records: DataFrame, topic: str, checkpoint: str) -> DataStreamWriter:
        return (records.select("key", "value").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("topic", topic)
                .option("checkpointLocation", checkpoint))


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
