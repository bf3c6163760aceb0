"""Counts by pickup time that come out early and are corrected when late trips arrive.

A 10-minute window's first count is published an hour after the window ends.  Trips
that arrive later are published as corrections, gathered over ten minutes of arrival.
Every message holds what it adds: ``pickup_count`` trips, ``first_count`` of them in
first counts.  So whoever adds up the messages of a window has its present count, and
the hourly sums and running totals need not know which messages are corrections.

When a trip is published follows from its pickup and arrival times alone, not from the
order of reading.  State holds only what is not yet published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.messages import decode_lenient, encode_json, with_message_datetimes
from curbside.functions.windows import instant_to_utc_wall_clock, utc_wall_clock_to_instant
from curbside.operators import decoding
from curbside.operators.popularity import LOCATION
from curbside.plans.common import FILES_PER_BATCH
from curbside.plans.trip_counts import DECODED_TRIPS_SQL
from curbside.schemas import COUNTS_TOPIC, SUMS_TOPIC, TRIP_TOPICS, WINDOW_RESULT_FIELDS
from curbside.sources.tables import LIVE_TRIP_MESSAGES, table_path
from curbside.sources.topics import FileTopics, TopicStore, as_records
from curbside.streaming import stages
from curbside.streaming.control import with_clock
from curbside.streaming.jobs import Run, start_totals_stage
from curbside.streaming.runner import Stage, run_to_end
from curbside.streaming.sinks import CsvSnapshots

# A first count waits this long after its window for trips that are held back.
WAIT_MINUTES = 60
COUNT_MINUTES, SUM_MINUTES = 10, 60
FIELDS = T.StructType([*WINDOW_RESULT_FIELDS.fields, T.StructField("first_count", T.LongType())])
COLUMNS = ["window_start", "window_end", LOCATION, "first_count", "pickup_count"]

CORRECTED_SUMS_PER_HOUR_SQL = f"""WITH {DECODED_TRIPS_SQL.replace("trip_messages", LIVE_TRIP_MESSAGES)},
timed AS (
  SELECT pickup_location_id, arrival,
         CASE WHEN json_type(j, '$.pickup_datetime') = 'VARCHAR'
               AND regexp_full_match(j ->> '$.pickup_datetime', '\\d{{4}}-\\d\\d-\\d\\d[T ]\\d\\d:\\d\\d:\\d\\d')
              THEN TRY_CAST(replace(j ->> '$.pickup_datetime', 'T', ' ') AS TIMESTAMP) END AS pickup
  FROM decoded
)
SELECT time_bucket(INTERVAL '1 hour', pickup) AS window_start,
       window_start + INTERVAL '1 hour' AS window_end, pickup_location_id,
       count(*) FILTER (arrival < time_bucket(INTERVAL '10 minutes', pickup) + INTERVAL '70 minutes')
         AS first_count,
       count(*) AS pickup_count
FROM timed WHERE pickup IS NOT NULL GROUP BY ALL"""


def window_end(ts: Column, minutes: int) -> Column:
    """End of the window of so many minutes, counted from 1970, that holds an instant."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(60 * minutes)) + 60 * minutes)


def later(ts: Column, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), ts)


def _start(rows: DataFrame, store: TopicStore, run: Run, minutes: int, lateness: str, name: str,
           topic: str) -> Stage:
    """Publish the sums of ``first_count`` and ``pickup_count`` per window when they are due.

    ``rows`` have a location, the end of their window, and the moment they are ``due``.
    """
    spark, clock = run.session, run.clock(name)
    # A row may be due this much later than others that arrive with it.
    ahead = f"{WAIT_MINUTES + minutes} minutes {lateness}"
    sums = with_clock(rows, "due", ahead, clock.stream(spark)).groupBy("due", "window_end", LOCATION).agg(
        F.sum("first_count").alias("first_count"), F.sum("pickup_count").alias("pickup_count"))
    end = instant_to_utc_wall_clock(F.col("window_end"))
    named = sums.withColumns({"window_start": F.timestamp_add("MINUTE", F.lit(-minutes), end), "window_end": end})
    records = as_records(named, topic, encode_json(COLUMNS, stages.RESULT_DATETIME_LAYOUT), F.col("due"))
    return Stage(store.write_stream(records, topic, run.checkpoint(name)).start(), clock)


def start_correctable_counts(store: TopicStore, run: Run,
                             lateness: str = stages.REPLAY_LATENESS) -> Stage:
    """First counts per window of pickup time and location, and their corrections, to the counts topic."""
    trips = decoding.timed_trips(store.read_stream(run.session, TRIP_TOPICS), keep=("timestamp",))
    arrival = F.col("timestamp")
    placed = trips.select("timestamp", LOCATION, window_end(
        utc_wall_clock_to_instant(F.col("pickup_datetime")), COUNT_MINUTES).alias("window_end"))
    first = later(F.col("window_end"), WAIT_MINUTES)
    rows = placed.select(
        LOCATION, "window_end", F.lit(1).cast("long").alias("pickup_count"),
        F.when(arrival < first, 1).otherwise(0).cast("long").alias("first_count"),
        F.when(arrival < first, first).otherwise(window_end(arrival, COUNT_MINUTES)).alias("due"))
    return _start(rows, store, run, COUNT_MINUTES, lateness, "correctable-counts", COUNTS_TOPIC)


def start_correctable_sums(store: TopicStore, run: Run,
                           lateness: str = stages.REPLAY_LATENESS) -> Stage:
    """Hourly sums of the published counts, once all first counts are in, and their corrections."""
    counts = _messages(store.read_stream(run.session, [COUNTS_TOPIC]))
    published, of_count = F.col("timestamp"), utc_wall_clock_to_instant(F.col("window_start"))
    hour = window_end(of_count, SUM_MINUTES)
    first = later(hour, WAIT_MINUTES)
    rows = counts.select(
        LOCATION, hour.alias("window_end"), "pickup_count", "first_count",
        F.when(published <= first, first).otherwise(window_end(published, SUM_MINUTES)).alias("due"))
    return _start(rows, store, run, SUM_MINUTES, lateness, "correctable-sums", SUMS_TOPIC)


def _messages(records: DataFrame) -> DataFrame:
    decoded = decode_lenient(records, FIELDS, keep=("timestamp",))
    return with_message_datetimes(decoded, ["window_start", "window_end"])


def present_sums(spark: SparkSession, store: TopicStore) -> DataFrame:
    """Hourly sums as published so far, corrections included."""
    return _messages(store.read(spark, [SUMS_TOPIC])).groupBy("window_start", "window_end", LOCATION).agg(
        F.sum("first_count").alias("first_count"), F.sum("pickup_count").alias("pickup_count"))


def start_corrected_totals(store: TopicStore, run: Run, lateness: str = stages.REPLAY_LATENESS) -> list[Stage]:
    """Counts, hourly sums and running totals per location, all running at once."""
    return [start_correctable_counts(store, run, lateness), start_correctable_sums(store, run, lateness),
            start_totals_stage(run.session, store, run, CsvSnapshots(run.path("totals-csv")))]


def live_sums_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live week's final hourly sums, with how much of each was in the first counts."""
    run = Run(spark, "live-sums")
    store = FileTopics(dict.fromkeys(TRIP_TOPICS, table_path(data_dir, LIVE_TRIP_MESSAGES)),
                       root=run.path("topics"), files_per_batch=FILES_PER_BATCH)
    run_to_end(spark, start_corrected_totals(store, run))
    return present_sums(spark, store)
