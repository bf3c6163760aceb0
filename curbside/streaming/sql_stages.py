"""Stages written as SQL text over tables that are read continuously.

Three parts make the strict pipeline:

* **Screening** reads the trip topics once and splits them: messages that strict
  decoding accepts, unchanged, and a quarantine of rejects with their reason.
* **Tables** are declared over the accepted messages and over the result topics.
  Each table that a window is counted over brings its watermark and its clock,
  so a stage is SQL text and nothing else.
* **Stages** run such a text and publish every closed window once.

A reject that reaches a table all the same fails the stage, which names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.windows import instant_to_utc_wall_clock, utc_wall_clock_to_instant
from curbside.operators import decoding
from curbside.operators.publishing import quarantine_topic
from curbside.plans.catalog import SUMS_PER_WINDOW_SQL, TRIPS_PER_WINDOW_SQL
from curbside.plans.ingest_sql import STRICT_REJECTS_SQL
from curbside.plans.trip_counts import DECODED_TRIPS_SQL
from curbside.schemas import (COUNTS_TOPIC, FHV_TOPIC, GREEN_TOPIC, SUMS_TOPIC,
                              TOPIC_RECORD_SCHEMA, TRIP_TOPICS)
from curbside.sources.topics import FileTopics, TopicStore
from curbside.streaming import stages
from curbside.streaming.control import Clock, Clocks, with_clock
from curbside.streaming.jobs import (COUNT_COLUMNS, SUM_COLUMNS, Run, read_counts_topic,
                                     read_sums_topic, start_top_location_view, trip_store)
from curbside.streaming.runner import Stage, run_to_end

TRIP_TABLES = {"fhv_trips": FHV_TOPIC, "green_trips": GREEN_TOPIC}
QUARANTINE_SCHEMA = T.StructType([*TOPIC_RECORD_SCHEMA.fields, T.StructField("reason", T.StringType())])

_ACCEPTED_TRIPS_SQL = f"""WITH {DECODED_TRIPS_SQL},
rejects AS ({STRICT_REJECTS_SQL}),
accepted AS (SELECT * FROM decoded ANTI JOIN rejects USING (topic, "partition", "offset"))"""
ACCEPTED_TRIPS_PER_10_MINUTES_SQL = _ACCEPTED_TRIPS_SQL + """
SELECT time_bucket(INTERVAL '10 minutes', arrival) AS window_start,
       window_start + INTERVAL '10 minutes' AS window_end,
       pickup_location_id, count(*) AS pickup_count
FROM accepted GROUP BY ALL"""
ACCEPTED_TRIPS_PER_HOUR_SQL = _ACCEPTED_TRIPS_SQL + """
SELECT pickup_location_id, count(*) AS pickup_count,
       time_bucket(INTERVAL '1 hour', time_bucket(INTERVAL '10 minutes', arrival)
                   + INTERVAL '10 minutes') AS window_start,
       window_start + INTERVAL '1 hour' AS window_end
FROM accepted GROUP BY ALL"""


# ---------------------------------------------------------------- screening
def start_screening(spark: SparkSession, store: TopicStore, run: Run,
                    name: str = "screening") -> tuple[Stage, FileTopics]:
    """Split the trip topics into accepted and rejected messages, each written once.

    Returns the stage and the store of accepted messages, which keep their topic,
    offset and arrival time.  Files hold them wherever ``store`` keeps its own: the
    file sink writes no message twice, and a broker would stamp a new arrival time.
    """
    screened = FileTopics(dict.fromkeys(TRIP_TOPICS, run.path(name)),
                          files_per_batch=getattr(store, "files_per_batch", None))
    messages = decoding.screened_messages(store.read_stream(spark, TRIP_TOPICS))
    rejected = F.when(F.col("reason").isNotNull(), quarantine_topic_of(F.col("topic")))
    query = (messages.withColumn("topic", F.coalesce(rejected, F.col("topic")))
             .writeStream.format("parquet").option("path", run.path(name))
             .option("checkpointLocation", run.checkpoint(name)).start())
    return Stage(query), screened


def quarantine_topic_of(topic):
    """The quarantine topic of a trip topic, as a column."""
    return F.create_map(*[F.lit(t) for name in TRIP_TOPICS
                          for t in (name, quarantine_topic(name))])[topic]


def quarantined(spark: SparkSession, run: Run, name: str = "screening") -> DataFrame:
    """The rejected messages of a run and why they were rejected."""
    rejects = [quarantine_topic(t) for t in TRIP_TOPICS]
    return (spark.read.schema(QUARANTINE_SCHEMA).parquet(run.path(name))
            .where(F.col("topic").isin(rejects)))


# ---------------------------------------------------------------- tables
class StreamingTables:
    """The trip and result tables, declared in a session as streams over their topics.

    ``proctime`` is when a row came into being: a trip's arrival, a result's window
    end.  Windows over it wait ``lateness`` for late rows.  ``drop_resent`` counts a
    result that was sent twice once.
    """

    def __init__(self, spark: SparkSession, run: Run, trips: TopicStore, results: TopicStore,
                 lateness: str = stages.REPLAY_LATENESS, drop_resent: bool = False):
        self.spark, self.run, self.lateness = spark, run, lateness
        self.clocks: dict[str, Clock] = {}
        for table, topic in TRIP_TABLES.items():
            rows = decoding.strict_trips(trips.read_stream(spark, [topic]))
            self._timed(table, rows.withColumnRenamed("arrival_ts", "proctime")) \
                .createOrReplaceTempView(table)
        counts = self._timed("popular_pickup_location", self._results(results, COUNTS_TOPIC).select(
            *COUNT_COLUMNS, utc_wall_clock_to_instant(F.col("window_end")).alias("proctime")))
        if drop_resent:
            counts = counts.dropDuplicatesWithinWatermark(COUNT_COLUMNS)
        counts.createOrReplaceTempView("popular_pickup_location")
        self._results(results, SUMS_TOPIC).select(*SUM_COLUMNS) \
            .createOrReplaceTempView("top_pickup_location")

    def _results(self, store: TopicStore, topic: str) -> DataFrame:
        return decoding.window_results(store.read_stream(self.spark, [topic]), keep=())

    def _timed(self, table: str, rows: DataFrame) -> DataFrame:
        self.clocks[table] = self.run.clock(table)
        return with_clock(rows, "proctime", self.lateness, self.clocks[table].stream(self.spark))

    def clock(self, *tables: str) -> Clocks:
        return Clocks([self.clocks[t] for t in tables])


# ---------------------------------------------------------------- stages
def _publish(tables: StreamingTables, store: TopicStore, text: str, size: str, topic: str,
             columns: list[str], reads: tuple[str, ...]) -> Stage:
    """Run a SQL text as a stage: each window it closes goes to ``topic`` once."""
    bounds = {c: instant_to_utc_wall_clock(F.col(c)) for c in ("window_start", "window_end")}
    results = tables.spark.sql(text, {"size": size}).withColumns(bounds)
    records = stages.window_result_records(results, topic, columns)
    query = store.write_stream(records, topic, tables.run.checkpoint(topic)).start()
    return Stage(query, tables.clock(*reads))


def start_trip_counts(tables: StreamingTables, store: TopicStore, size: str) -> Stage:
    """Trips per window and location, from both trip tables to the counts topic."""
    return _publish(tables, store, TRIPS_PER_WINDOW_SQL, size, COUNTS_TOPIC, COUNT_COLUMNS,
                    tuple(TRIP_TABLES))


def start_count_sums(tables: StreamingTables, store: TopicStore, size: str) -> Stage:
    """Sums per longer window, from the table of counts to the sums topic."""
    return _publish(tables, store, SUMS_PER_WINDOW_SQL, size, SUMS_TOPIC, SUM_COLUMNS,
                    ("popular_pickup_location",))


def start_sql_stages(spark: SparkSession, store: TopicStore, run: Run, count_window: str,
                     sum_window: str | None = None, lateness: str = stages.REPLAY_LATENESS,
                     quarantine: bool = True, drop_resent: bool = False,
                     show: bool = True) -> list[Stage]:
    """Start screening, the counts and, given a ``sum_window``, their sums and the live view.

    All tables are declared before any stage starts.  Without ``quarantine`` the
    trip tables read the topics themselves, and the first reject ends the run.
    """
    started, trips = [], store
    if quarantine:
        screening, trips = start_screening(spark, store, run)
        started.append(screening)
    tables = StreamingTables(spark, run, trips, store, lateness, drop_resent)
    started.append(start_trip_counts(tables, store, count_window))
    if sum_window:
        started.append(start_count_sums(tables, store, sum_window))
        started += start_top_location_view(spark.table("top_pickup_location"), run, show)
    return started


def sql_popularity_10m(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Accepted trips per 10-minute window and location, counted by SQL over live tables.

    Rejected messages are quarantined first; without ``quarantine`` the first one
    fails the job, which names it.
    """
    run = Run(spark, "sql-popularity-10m")
    store = trip_store(data_dir, run)
    run_to_end(spark, start_sql_stages(run.session, store, run, "10 minutes", quarantine=quarantine))
    return read_counts_topic(spark, store)


def run_sql_preset(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """The SQL preset: 10-minute counts, hourly sums of them, and the live view of the sums.

    The stages run at once, each as SQL over tables that the stage before it is
    still filling.  The result is the hourly sums.
    """
    from curbside.streaming.presets import SQL_PRESET, start_preset
    run = Run(spark, "sql-preset")
    store = trip_store(data_dir, run)
    run_to_end(spark, start_preset(run.session, store, run, SQL_PRESET, show=show))
    return read_sums_topic(spark, store)
