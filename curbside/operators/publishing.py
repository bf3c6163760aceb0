"""Publishing cleaned trips as keyless JSON messages.

Each converted row becomes one record: a trip message on the feed's topic if
strict conversion succeeded, or a quarantine record (the raw texts and the
first failing field) on the feed's quarantine topic.  Both kinds come from a
single pass over the rows and are written in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.messages import encode_json
from curbside.operators import cleaning
from curbside.schemas import FHV_TOPIC, GREEN_TOPIC

FEED_TOPICS = {"fhv": FHV_TOPIC, "green": GREEN_TOPIC}


def quarantine_topic(topic: str) -> str:
    return f"{topic}-quarantine"


def feed_topics(feed: str) -> list[str]:
    """The topics that publishing a feed writes to: its messages and its quarantine."""
    return [FEED_TOPICS[feed], quarantine_topic(FEED_TOPICS[feed])]


def publish_records(rows: DataFrame, feed: str) -> DataFrame:
    """Topic records for the rows of one feed: messages and quarantined lines."""
    topic = FEED_TOPICS[feed]
    fields = cleaning.FHV_FIELDS if feed == "fhv" else cleaning.GREEN_FIELDS
    converted = cleaning.convert(rows, feed)
    ok = F.col("failed_field").isNull()
    value = F.when(ok, encode_json(fields)).otherwise(
        encode_json(["location_text", "pickup_text", "failed_field"]))
    return converted.select(
        F.when(ok, F.lit(topic)).otherwise(F.lit(quarantine_topic(topic))).alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"))
