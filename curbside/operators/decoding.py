"""Decoding of trip and window-result topics into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.messages import (decode_lenient, strict_parts, strict_reject_reason,
                                         value_text, with_message_datetimes)
from curbside.functions.rows import keep_rows
from curbside.functions.text import parse_message_datetime
from curbside.schemas import (FHV_MESSAGE_FIELDS, FHV_TOPIC, GREEN_MESSAGE_FIELDS,
                              GREEN_TOPIC, TOPIC_RECORD_SCHEMA, TRIP_KEY_FIELDS, WINDOW_RESULT_FIELDS)

RECORD_KEYS = ("topic", "partition", "offset")


def trip_keys(records: DataFrame, keep=RECORD_KEYS) -> DataFrame:
    """Location, pickup time and arrival time of each decodable trip message.

    ``arrival_ts`` is the record timestamp: the time the trip reached the
    topic, which stands in for processing time.
    """
    keep = tuple(keep) + ("timestamp",)
    out = decode_lenient(records, TRIP_KEY_FIELDS, keep=keep)
    out = with_message_datetimes(out, ["pickup_datetime"])
    return out.withColumnRenamed("timestamp", "arrival_ts")


def timed_trips(records: DataFrame, keep=()) -> DataFrame:
    """``pickup_location_id, pickup_datetime`` of trips whose pickup time parses.

    Columns of the record named in ``keep`` come along.

    The pickup time is parsed once per message and filtered on through
    ``keep_rows``.
    """
    decoded = decode_lenient(records, TRIP_KEY_FIELDS, keep=keep)
    columns = {c: F.col(c) for c in keep} | {
        "pickup_location_id": F.col("pickup_location_id"),
        "pickup_datetime": parse_message_datetime(F.col("pickup_datetime"))}
    return keep_rows(decoded, columns, F.col("pickup_datetime").isNotNull())


def trip_arrivals(records: DataFrame, keep=("topic",)) -> DataFrame:
    """The narrowest decode for counting: ``topic, arrival_ts, pickup_location_id``."""
    out = decode_lenient(records, T.StructType([TRIP_KEY_FIELDS["pickup_location_id"]]),
                         keep=(*keep, "timestamp"))
    return out.withColumnRenamed("timestamp", "arrival_ts")


def fhv_messages(records: DataFrame) -> DataFrame:
    """Every field of the fhv-trips messages, typed."""
    fhv = records.where(F.col("topic") == F.lit(FHV_TOPIC))
    out = decode_lenient(fhv, FHV_MESSAGE_FIELDS, keep=("partition", "offset"))
    return with_message_datetimes(out, ["pickup_datetime", "dropoff_datetime"])


def green_messages(records: DataFrame) -> DataFrame:
    """Every field of the green-trips messages, typed."""
    green = records.where(F.col("topic") == F.lit(GREEN_TOPIC))
    out = decode_lenient(green, GREEN_MESSAGE_FIELDS, keep=("partition", "offset"))
    return with_message_datetimes(out, ["pickup_datetime", "dropoff_datetime"])


def published_times(records: DataFrame) -> DataFrame:
    """Topic, location and both times of trip messages of either feed."""
    fields = T.StructType([FHV_MESSAGE_FIELDS[f] for f in
                           ("pickup_location_id", "pickup_datetime", "dropoff_datetime")])
    out = decode_lenient(records, fields, keep=("topic",))
    return with_message_datetimes(out, ["pickup_datetime", "dropoff_datetime"])


def window_results(records: DataFrame, keep=RECORD_KEYS + ("timestamp",)) -> DataFrame:
    """Window bounds, location and count of each decodable window-result message."""
    out = decode_lenient(records, WINDOW_RESULT_FIELDS, keep=keep)
    return with_message_datetimes(out, ["window_start", "window_end"])


def result_counts(records: DataFrame, keep=()) -> DataFrame:
    """``timestamp, pickup_location_id, pickup_count`` of window-result messages.

    The window fields inside the value are not parsed: roll-ups window on the
    record timestamp, the time the result arrived.
    """
    fields = T.StructType([WINDOW_RESULT_FIELDS["pickup_location_id"],
                           WINDOW_RESULT_FIELDS["pickup_count"]])
    return decode_lenient(records, fields, keep=("timestamp", *keep))


def _strict_staged(records: DataFrame, keep) -> tuple[DataFrame, Column]:
    parts = strict_parts(value_text())
    staged = records.select(*keep, *[c.alias(n) for n, c in parts.items()])
    reason = strict_reject_reason(F.col("_text"), F.col("_p"), F.col("_raw_location"))
    return staged, reason


def strict_rejects(records: DataFrame) -> DataFrame:
    """Trip messages strict decoding rejects, with the reason.

    Each value is parsed once; the rejects come out of a generator so that
    the reason is not recomputed by a pushed-down filter.
    """
    staged, reason = _strict_staged(records, RECORD_KEYS)
    return staged.select(*RECORD_KEYS,
                         F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reason"))


def strict_trips(records: DataFrame) -> DataFrame:
    """Strictly decoded trips: the job fails on the first rejected message.

    Location, pickup time and arrival time of each trip.  NULL and empty values
    are skipped; a missing or null field is NULL.  The error names the topic,
    partition and offset of the message.
    """
    staged, reason = _strict_staged(records, RECORD_KEYS + ("timestamp",))
    failure = F.raise_error(F.concat(
        F.lit("strict decoding rejected message "), F.col("topic"), F.lit("/"),
        F.col("partition").cast("string"), F.lit("@"), F.col("offset").cast("string"),
        F.lit(": "), reason))
    accepted = F.when(reason.isNotNull(), failure).when(_has_text(), F.array(F.col("_p")))
    trips = staged.select(F.col("timestamp").alias("arrival_ts"), F.explode(accepted).alias("_trip"))
    return trips.select(F.col("_trip.pickup_location_id"),
                        parse_message_datetime(F.col("_trip.pickup_datetime")).alias("pickup_datetime"),
                        "arrival_ts")


def _has_text() -> Column:
    return F.col("_text").isNotNull() & (F.col("_text") != F.lit(""))


def screened_messages(records: DataFrame) -> DataFrame:
    """Trip messages with ``reason``: NULL where strict decoding accepts, else why it rejects.

    The messages themselves stay as they are; those without a value are left out.
    """
    names = TOPIC_RECORD_SCHEMA.names
    staged, reason = _strict_staged(records, names)
    return staged.select(*names, F.explode(F.when(_has_text(), F.array(reason))).alias("reason"))
