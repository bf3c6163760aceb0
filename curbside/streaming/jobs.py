"""Continuous jobs over the topics, and their bounded runs over a data folder.

The ``start_*`` functions build and start one streaming query each over any
``TopicStore`` (Kafka or files).  The functions taking ``(spark, data_dir)``
replay the recorded topics of a data folder through those same queries,
close the last windows at the end of input, and return what the queries
wrote, read back as a table.  Each run writes under a fresh folder in the
session's shared checkpoint folder: one checkpoint per query, topics, files.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from curbside.functions.windows import utc_wall_clock_to_instant
from curbside.operators import decoding, popularity, publishing
from curbside.operators.popularity import LOCATION
from curbside.plans.common import data_topics
from curbside.runtime import new_run_dir, streaming_session
from curbside.schemas import COUNTS_TOPIC, CSV_SCHEMAS, SUMS_TOPIC, TRIP_TOPICS
from curbside.sources.csv_files import read_csv_stream
from curbside.sources.topics import FileTopics, TopicStore, union_all
from curbside.streaming import stages
from curbside.streaming.control import Clock, with_clock
from curbside.streaming.runner import Stage, close_idle_windows, close_windows, run_to_end
from curbside.streaming.sinks import CsvSnapshots, VersionedTotals

COUNT_COLUMNS = ["window_start", "window_end", LOCATION, "pickup_count"]
SUM_COLUMNS = [LOCATION, "pickup_count", "window_start", "window_end"]
# Recorded trips are up to two days late.
IDLE_LATENESS = "3 days"


class Run:
    """One run of a job: its folders and the session its streams run in.

    Folders: one checkpoint per query, the stages' clocks, outputs.  The
    streams run in a child session (``runtime.streaming_session``) whose
    state partitions are sized for the cluster, whatever the caller's
    shuffle-partition setting.
    """

    def __init__(self, spark: SparkSession, label: str, folder: str | None = None,
                 state_partitions: int | None = None, state_on_disk: bool = False):
        self.resumable = folder is not None
        self.folder = folder or new_run_dir(spark, label)
        self.session = streaming_session(spark, state_partitions, state_on_disk)

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def clock(self, name: str) -> Clock:
        return Clock(f"{self.folder}/control/{name}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


# ---------------------------------------------------------------- stage 1
def start_count_stage(spark: SparkSession, store: TopicStore, run: Run, size: str,
                      lateness: str = stages.REPLAY_LATENESS, name: str = "counts",
                      out_topic: str = COUNTS_TOPIC) -> Stage:
    """Trips of both topics per ``size`` arrival window and location, to a topic."""
    trips = decoding.trip_arrivals(store.read_stream(spark, TRIP_TOPICS))
    clock = run.clock(name)
    counts = stages.counts_stage(trips, "arrival_ts", size, lateness, clock.stream(spark))
    out = stages.window_result_records(counts, out_topic, COUNT_COLUMNS)
    query = store.write_stream(out, out_topic, run.checkpoint(name)).start()
    return Stage(query, clock)


# ---------------------------------------------------------------- stage 2
def start_sum_stage(spark: SparkSession, store: TopicStore, run: Run, size: str,
                    lateness: str = stages.REPLAY_LATENESS, name: str = "sums",
                    in_topic: str = COUNTS_TOPIC, out_topic: str = SUMS_TOPIC,
                    drop_resent: bool = False, by_window_end: bool = False) -> Stage:
    """Window counts summed per ``size`` window of their arrival, to a topic.

    ``by_window_end`` takes the window end inside the message as its arrival:
    Kafka stamps a record when it is sent, which may be in a later window.

    ``drop_resent`` counts a message whose topic, partition and value repeat
    an earlier one (within ``lateness``) only once: a Kafka sink delivers at
    least once, so a retried stage-1 batch can send a result again.  The state
    knows each message by a digest, whatever its size.
    """
    records = store.read_stream(spark, [in_topic])
    identity = ("topic", "partition", "digest") if drop_resent else ()
    if drop_resent:
        records = records.withColumn("digest", F.unhex(F.sha2("value", 256)))
    if by_window_end:
        counts = decoding.window_results(records, keep=identity).withColumn(
            "timestamp", utc_wall_clock_to_instant(F.col("window_end")))
    else:
        counts = decoding.result_counts(records, keep=identity)
    clock = run.clock(name)
    timed = with_clock(counts.select("timestamp", LOCATION, "pickup_count", *identity),
                       "timestamp", lateness, clock.stream(spark))
    if drop_resent:
        timed = timed.dropDuplicatesWithinWatermark(list(identity))
    sums = popularity.window_sums(timed, "timestamp", size)
    out = stages.window_result_records(sums, out_topic, SUM_COLUMNS)
    query = store.write_stream(out, out_topic, run.checkpoint(name)).start()
    return Stage(query, clock)


# ---------------------------------------------------------------- stage 3
def start_totals_stage(spark: SparkSession, store: TopicStore, run: Run,
                       snapshots: CsvSnapshots, name: str = "totals") -> Stage:
    """Running totals per location over the window sums (state never expires).

    After every batch the whole totals table -- one row per location -- is
    written as a headerless CSV snapshot.
    """
    sums = decoding.result_counts(store.read_stream(spark, [SUMS_TOPIC]))
    totals = sums.groupBy(LOCATION).agg(F.sum("pickup_count").alias("total_pickup_count"))
    query = (totals.writeStream.outputMode("complete").foreachBatch(snapshots.write)
             .option("checkpointLocation", run.checkpoint(name)).start())
    return Stage(query)


def read_counts_topic(spark: SparkSession, store: TopicStore, topic: str = COUNTS_TOPIC) -> DataFrame:
    return decoding.window_results(store.read(spark, [topic]), keep=()).select(*COUNT_COLUMNS)


def read_sums_topic(spark: SparkSession, store: TopicStore, topic: str = SUMS_TOPIC) -> DataFrame:
    return decoding.window_results(store.read(spark, [topic]), keep=()).select(*SUM_COLUMNS)


def trip_store(data_dir: str, run: Run) -> FileTopics:
    return data_topics(data_dir, root=run.path("topics"), topics=TRIP_TOPICS)


def _counts_job(spark: SparkSession, data_dir: str, size: str, label: str) -> DataFrame:
    run = Run(spark, label)
    store = trip_store(data_dir, run)
    run_to_end(spark, [start_count_stage(run.session, store, run, size)])
    return read_counts_topic(spark, store)


def py_popularity_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 of the Python preset: 3-minute counts written to the counts topic."""
    return _counts_job(spark, data_dir, "3 minutes", "py-popularity-3m")


def stream_popularity_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 10-minute counts, each window written once when it closes."""
    return _counts_job(spark, data_dir, "10 minutes", "stream-popularity-10m")


def _sums_job(spark: SparkSession, data_dir: str, size: str, label: str,
              drop_resent: bool = False) -> DataFrame:
    run = Run(spark, label, state_on_disk=drop_resent)
    store = data_topics(data_dir, root=run.path("topics"), topics=[COUNTS_TOPIC])
    run_to_end(spark, [start_sum_stage(run.session, store, run, size,
                                       drop_resent=drop_resent)])
    return read_sums_topic(spark, store)


def sql_rollup_60m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 of the SQL preset: hourly sums of window counts, to the sums topic."""
    return _sums_job(spark, data_dir, "60 minutes", "sql-rollup-60m")


def py_rollup_20m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 of the Python preset: 20-minute sums of window counts."""
    return _sums_job(spark, data_dir, "20 minutes", "py-rollup-20m")


def stream_rollup_60m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous hourly sums of the window counts read from their topic."""
    return _sums_job(spark, data_dir, "60 minutes", "stream-rollup-60m")


def stream_rollup_dedup_60m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous hourly sums of the window counts, each re-sent message counted once.

    Copies of a message (same topic, partition and value) that arrive within
    the lateness allowance count once.  A copy in a later micro-batch is
    dropped; among copies in one micro-batch the first one the task meets is
    kept, which is the lowest offset when a task reads a topic partition in
    order (a Kafka partition split over several tasks loses that guarantee).
    """
    return _sums_job(spark, data_dir, "60 minutes", "stream-rollup-dedup-60m",
                     drop_resent=True)


def stream_busiest_location_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous busiest location per 30-minute window, one row per window."""
    run = Run(spark, "stream-busiest-30m")
    store = trip_store(data_dir, run)
    clock = run.clock("busiest")
    trips = decoding.trip_arrivals(store.read_stream(run.session, TRIP_TOPICS))
    best = stages.busiest_stage(trips, "arrival_ts", "30 minutes", markers=clock.stream(run.session))
    out = run.path("busiest")
    query = (best.writeStream.format("parquet").outputMode("append").option("path", out)
             .option("checkpointLocation", run.checkpoint("busiest")).start())
    run_to_end(spark, [Stage(query, clock)], settle=2)
    return spark.read.parquet(out).select(*COUNT_COLUMNS)


def stream_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per location, each emitted again only when it has changed; the last of each.

    An update-mode query also emits totals that a batch touched without changing
    them; the table tells the two apart by ``changed_in``.
    """
    run = Run(spark, "stream-totals")
    store = data_topics(data_dir, root=run.path("topics"), topics=[SUMS_TOPIC])
    sums = decoding.result_counts(store.read_stream(run.session, [SUMS_TOPIC]))
    totals = sums.groupBy(LOCATION).agg(F.sum("pickup_count").alias("total_pickup_count"))
    table = VersionedTotals(run.path("totals"))
    query = (totals.writeStream.outputMode("update").foreachBatch(table.update)
             .option("checkpointLocation", run.checkpoint("totals")).start())
    run_to_end(spark, [Stage(query)])
    return table.current(spark).drop("changed_in")


def start_totals_upsert(spark: SparkSession, store: TopicStore, run: Run,
                        table: VersionedTotals, name: str = "upsert") -> Stage:
    """Merge each batch of window sums into a stored totals table by location."""
    sums = decoding.result_counts(store.read_stream(spark, [SUMS_TOPIC]))
    query = (sums.writeStream.foreachBatch(table.merge)
             .option("checkpointLocation", run.checkpoint(name)).start())
    return Stage(query)


def location_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored totals table after merging every batch of the window-sum topic."""
    run = Run(spark, "totals-upsert")
    store = data_topics(data_dir, root=run.path("topics"), topics=[SUMS_TOPIC])
    table = VersionedTotals(run.path("totals"))
    run_to_end(spark, [start_totals_upsert(run.session, store, run, table)])
    return table.current(spark).drop("changed_in")


def start_top_location_view(rows: DataFrame, run: Run, show: bool = True) -> list[Stage]:
    """Every row of a stream as it arrives: stored, and shown on the console."""
    out = [Stage(rows.writeStream.format("parquet").option("path", run.path("view"))
                 .option("checkpointLocation", run.checkpoint("view")).start())]
    if show:
        out.append(Stage(rows.writeStream.foreachBatch(_show_first_rows)
                         .option("checkpointLocation", run.checkpoint("console")).start()))
    return out


def _show_first_rows(batch: DataFrame, batch_id: int) -> None:
    # Spark's console sink would bring every row of the batch to the driver.
    batch.show(20, truncate=False)


def sql_top_location_view(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """The live view of the sums topic: every decoded message, as it arrived.

    Rows are shown on the console as they arrive (20 per micro-batch) and
    stored; the stored rows are returned.
    """
    run = Run(spark, "top-location-view")
    store = data_topics(data_dir, root=run.path("topics"), topics=[SUMS_TOPIC])
    sums = decoding.window_results(store.read_stream(run.session, [SUMS_TOPIC]), keep=())
    run_to_end(spark, start_top_location_view(sums.select(*SUM_COLUMNS), run, show=show))
    return spark.read.parquet(run.path("view"))


def run_py_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Python preset: 3-minute counts, 20-minute sums, running totals.

    The three queries run at once; each reads the previous one's topic.  The
    result is the last totals snapshot.
    """
    from curbside.streaming.presets import PYTHON_PRESET, start_preset
    run = Run(spark, "py-preset")
    store = trip_store(data_dir, run)
    run_to_end(spark, start_preset(run.session, store, run, PYTHON_PRESET))
    return read_totals(spark, run)


ROLLING_CSV_SCHEMA = ("window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, "
                      "pickup_location_id BIGINT, pickup_count BIGINT")


def start_rolling_csv_counts(spark: SparkSession, store: TopicStore, run: Run, folder: str,
                             size: str = "10 minutes", writers: int = 4,
                             rows_per_file: int = 2_000_000, roll_interval: str = "1 hour",
                             lateness: str = stages.REPLAY_LATENESS, bounded: bool = True) -> Stage:
    """Window counts written as rolling CSV files by at most ``writers`` tasks.

    A file never holds more than ``rows_per_file`` rows (about 128 MB of
    these rows), and every micro-batch starts new files: a live run (not
    ``bounded``) writes one batch each ``roll_interval``, while a replay takes
    its batches without a pause.  The file sink's commit log makes a restarted
    query skip committed batches.
    The location is widened to BIGINT, as the file table declares it.
    """
    clock = run.clock("rolling")
    trips = decoding.trip_arrivals(store.read_stream(spark, TRIP_TOPICS))
    counts = stages.counts_stage(trips, "arrival_ts", size, lateness, clock.stream(spark))
    writer = (counts.withColumn(LOCATION, F.col(LOCATION).cast("bigint")).repartition(writers)
              .writeStream.format("csv").option("path", folder)
              .option("maxRecordsPerFile", str(rows_per_file))
              .option("checkpointLocation", run.checkpoint("rolling")))
    if not bounded:
        writer = writer.trigger(processingTime=roll_interval)
    return Stage(writer.start(), clock)


def rolling_csv_sink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute counts as rolling CSV files by at most 4 writers, read back."""
    run = Run(spark, "rolling-csv")
    store = trip_store(data_dir, run)
    out = run.path("rolling_pickup_counts")
    run_to_end(spark, [start_rolling_csv_counts(run.session, store, run, out)])
    return spark.read.schema(ROLLING_CSV_SCHEMA).csv(out)


def processing_time_popularity(spark: SparkSession, data_dir: str,
                               size: str = "10 minutes") -> DataFrame:
    """Counts per window of the engine's clock when each micro-batch runs.

    Every row is stamped with the batch's processing time, exactly as a
    processing-time table stamps rows, so results depend on when it runs.
    """
    run = Run(spark, "processing-time")
    store = trip_store(data_dir, run)
    clock = run.clock("counts")
    trips = decoding.trip_arrivals(store.read_stream(run.session, TRIP_TOPICS))
    stamped = trips.withColumn("proctime", F.current_timestamp())
    counts = stages.counts_stage(stamped, "proctime", size, "0 seconds", clock.stream(run.session))
    out = run.path("counts")
    query = (counts.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", run.checkpoint("counts")).start())
    run_to_end(spark, [Stage(query, clock)])
    return spark.read.parquet(out).select(*COUNT_COLUMNS)


def idle_window_close_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live 10-minute count whose last windows close although no more trips arrive.

    Nothing marks the end of the input: once the topics are silent, the time of
    day closes the windows, as in a clock-driven engine.
    """
    run = Run(spark, "idle-close")
    store = trip_store(data_dir, run)
    stage = start_count_stage(run.session, store, run, "10 minutes", IDLE_LATENESS)
    try:
        close_idle_windows(spark, [stage])
    finally:
        stage.query.stop()
    return read_counts_topic(spark, store)


class LateRows(StreamingQueryListener):
    """Rows that each micro-batch of a session's queries dropped as too late.

    A query itself remembers only its last 100 batches.
    """

    def __init__(self):
        self.batches: dict[tuple[str, int], tuple] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        dropped = sum(s.numRowsDroppedByWatermark for s in p.stateOperators)
        self.batches[str(p.id), p.batchId] = (p.batchId, p.eventTime.get("watermark"), dropped,
                                              p.numInputRows)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def report(self, spark: SparkSession, query: StreamingQuery, timeout_s: float = 60.0) -> DataFrame:
        """One row per micro-batch that ``query`` has run since the listener was added."""
        last = (str(query.id), query.lastProgress["batchId"])
        deadline = time.monotonic() + timeout_s
        while last not in self.batches:       # events arrive a moment after the batch
            if time.monotonic() > deadline:
                raise TimeoutError("the progress of the last micro-batch was not reported")
            time.sleep(0.05)
        rows = sorted(row for (query_id, _), row in self.batches.items() if query_id == last[0])
        return spark.createDataFrame(rows, "batch_id BIGINT, watermark STRING, "
                                     "rows_dropped BIGINT, input_rows BIGINT")


def start_late_pickup_counts(spark: SparkSession, store: TopicStore, run: Run, lateness: str,
                             size: str = "10 minutes") -> tuple[Stage, LateRows]:
    """Counts per ``size`` window of pickup time, dropping trips later than ``lateness``.

    Pickup time has no zone; it is read as UTC for the watermark.  Trips
    whose pickup time is behind the watermark when they arrive are dropped
    and reported per batch.
    """
    late = LateRows()
    spark.streams.addListener(late)
    trips = decoding.timed_trips(store.read_stream(spark, TRIP_TOPICS))
    timed = trips.select(utc_wall_clock_to_instant(F.col("pickup_datetime")).alias("pickup_ts"),
                         LOCATION)
    clock = run.clock("late")
    counts = stages.counts_stage(timed, "pickup_ts", size, lateness, clock.stream(spark))
    query = (counts.writeStream.format("parquet").option("path", run.path("counts"))
             .option("checkpointLocation", run.checkpoint("late")).start())
    return Stage(query, clock), late


def late_trips_by_window(spark: SparkSession, store: TopicStore, emitted: DataFrame,
                         size: str = "10 minutes") -> DataFrame:
    """Trips dropped as late, per pickup-time window and location.

    The stream's emitted counts are compared with the same counts over every
    trip the topics hold; the difference is what the lateness limit dropped.
    """
    timed = decoding.timed_trips(store.read(spark, TRIP_TOPICS))
    full = popularity.window_counts(timed, "pickup_datetime", size, instant=False)
    keys = ["window_start", "window_end", LOCATION]
    joined = full.join(emitted.withColumnRenamed("pickup_count", "_emitted"),
                       on=[full[k].eqNullSafe(emitted[k]) for k in keys], how="left")
    late = F.col("pickup_count") - F.coalesce(F.col("_emitted"), F.lit(0))
    return (joined.select(*[full[k] for k in keys], late.alias("late_trips"))
            .where(F.col("late_trips") > 0))


def late_trip_drop_stream(spark: SparkSession, data_dir: str,
                          lateness: str = "1 hour") -> DataFrame:
    """Pickup-time counts with a lateness limit; late trips are dropped and reported.

    The topics are read a file at a time, and a trip can only be late for a file
    before its own.  Returns the counts; the report of dropped trips per batch is
    written next to them.
    """
    run = Run(spark, "late-drop")
    store = trip_store(data_dir, run)
    store.files_per_batch = 1
    stage, late = start_late_pickup_counts(run.session, store, run, lateness)
    try:
        close_windows(spark, stage)
        late.report(spark, stage.query).write.parquet(run.path("late_report"))
    finally:
        stage.query.stop()
    return spark.read.parquet(run.path("counts")).select(*COUNT_COLUMNS)


def start_publish_arriving_files(spark: SparkSession, folders: dict[str, str], store: TopicStore,
                                 run: Run, max_files_per_trigger: int | None = None) -> Stage:
    """Publish CSV trip files as they arrive in the folder of their feed, each file once.

    Lines failing strict conversion go to the feed's quarantine topic.  One query
    serves all feeds, so their messages reach the topics in order of time.  The
    checkpoint records which files were read, so a restart resumes.
    """
    parts = [publishing.publish_records(
        read_csv_stream(spark, folder, CSV_SCHEMAS[feed], max_files_per_trigger), feed)
        for feed, folder in folders.items()]
    topics = [t for feed in folders for t in publishing.feed_topics(feed)]
    return Stage(store.write_stream_all(union_all(parts), topics, run.checkpoint("publish")).start())


def start_files_to_totals(spark: SparkSession, folders: dict[str, str], store: TopicStore,
                          run: Run, max_files_per_trigger: int | None = None) -> list[Stage]:
    """The whole pipeline over arriving files, all stages running at once.

    Trips are published, counted per 3 minutes, summed per 20 minutes, and
    totalled per location in CSV snapshots (``read_totals``).
    """
    from curbside.streaming.presets import PYTHON_PRESET, start_preset
    publish = start_publish_arriving_files(spark, folders, store, run, max_files_per_trigger)
    return [publish, *start_preset(spark, store, run, PYTHON_PRESET, bounded=False)]


def read_totals(spark: SparkSession, run: Run) -> DataFrame:
    """The latest totals per location of a preset that writes them."""
    return CsvSnapshots(run.path("totals-csv")).latest(spark)
