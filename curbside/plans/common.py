"""Topic stores over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.decoding import result_counts, trip_arrivals
from curbside.schemas import COUNTS_TOPIC, FHV_TOPIC, GREEN_TOPIC, SUMS_TOPIC, TRIP_TOPICS
from curbside.sources.tables import (PICKUP_COUNT_MESSAGES, PICKUP_SUM_MESSAGES,
                                     TRIP_MESSAGES, table_path)
from curbside.sources.topics import FileTopics

# A failed micro-batch of a replay repeats at most this many files.
FILES_PER_BATCH = 1000


def data_topics(data_dir: str, root: str | None = None,
                topics=(FHV_TOPIC, GREEN_TOPIC, COUNTS_TOPIC, SUMS_TOPIC)) -> FileTopics:
    """Topics as recorded in a data folder; records written go under ``root``.

    Only ``topics`` are read from the data folder; others are read from
    ``root``, where a pipeline's own stages write them.
    """
    tables = {FHV_TOPIC: TRIP_MESSAGES, GREEN_TOPIC: TRIP_MESSAGES,
              COUNTS_TOPIC: PICKUP_COUNT_MESSAGES, SUMS_TOPIC: PICKUP_SUM_MESSAGES}
    return FileTopics({t: table_path(data_dir, tables[t]) for t in topics}, root=root,
                      files_per_batch=FILES_PER_BATCH)


def trip_records(spark: SparkSession, data_dir: str, topics=TRIP_TOPICS) -> DataFrame:
    return data_topics(data_dir).read(spark, topics)


def arrivals(spark: SparkSession, data_dir: str, topics=TRIP_TOPICS) -> DataFrame:
    """Leniently decoded trips: ``topic, arrival_ts, pickup_location_id``."""
    return trip_arrivals(trip_records(spark, data_dir, topics))


def counts_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_topics(data_dir).read(spark, [COUNTS_TOPIC])


def sums_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_topics(data_dir).read(spark, [SUMS_TOPIC])


def sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_counts(sums_records(spark, data_dir))
