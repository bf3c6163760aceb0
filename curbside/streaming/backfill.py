"""A live count that starts with the archive and goes on from the topics.

A broker keeps a few hours of messages, an archive keeps all of them.  When a run
first starts, the last archived offset of each topic partition becomes its handover:
messages up to there are taken from the archive, later ones from the topic.

The archive is counted day by day in batch jobs, since days already lie apart.  Each
day adds its counts per window to a folder that the live query reads as one more
input.  So every window, old or new, comes out of one query, once, as soon as it can
be complete: while days are missing, the query's watermark follows the archive.

``recount_archive`` replays an archive alone, through the counts and the sums of them.
Its days lie apart, so nothing in a later day belongs to a window that an earlier one has
completed.  Windows therefore close day by day, and the state never holds more than the
windows of one day, however many days there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.operators import decoding, popularity
from curbside.operators.popularity import LOCATION
from curbside.schemas import COUNTS_TOPIC, TRIP_TOPICS
from curbside.sources import fs
from curbside.sources.topics import FileTopics, TopicStore
from curbside.streaming import stages
from curbside.streaming.archive import MessageArchive, start_archive
from curbside.streaming.control import Clock, with_clock
from curbside.streaming.jobs import COUNT_COLUMNS, Run, read_sums_topic, start_sum_stage, trip_store
from curbside.streaming.runner import Stage, drain, run_to_end
from curbside.streaming.sinks import BatchFolders

PARTITION = ["topic", "partition"]
COUNTED_SCHEMA = f"arrival_ts TIMESTAMP, {LOCATION} INT, pickup_count BIGINT"
# Messages may reach a topic this long after others that bear a later time.
TOPIC_LATENESS = "1 day"
# An archive read day by day has no message later than those of the days before.
IN_ORDER = "0 seconds"


def handover(spark: SparkSession, archive: MessageArchive, run: Run) -> DataFrame:
    """The last archived offset of each topic partition when the run first started."""
    versions = BatchFolders(run.path("handover"), "v")
    if versions.committed(spark, 0) is None:
        (archive.read(spark, TRIP_TOPICS).groupBy(*PARTITION).agg(F.max("offset").alias("last_offset"))
         .write.parquet(versions.new_attempt(0)))
    return spark.read.parquet(versions.committed(spark, 0))


def check_no_gap(spark: SparkSession, live: TopicStore, ends: DataFrame) -> None:
    """Fail if a topic partition begins beyond the message that follows its archived ones."""
    begins = live.read(spark, TRIP_TOPICS).groupBy(*PARTITION).agg(F.min("offset").alias("begin"))
    needed = F.coalesce(F.col("last_offset"), F.lit(-1)) + 1
    gap = begins.join(ends, PARTITION, "left").where(F.col("begin") > needed) \
        .select(*PARTITION, "begin", needed.alias("needed")).orderBy(*PARTITION).first()
    if gap:
        raise ValueError(f"messages {gap.needed} to {gap.begin - 1} of {gap.topic}/{gap.partition} "
                         "are neither in the archive nor in the topic")


@dataclass
class Backfill:
    """A running count and the archived days that it still waits for."""

    archive: MessageArchive
    ends: DataFrame
    run: Run
    size: str
    stage: Stage
    clock: Clock

    def folder(self, day: str) -> str:
        return f"{self.run.path('counted-days')}/{day}"

    def missing_days(self, spark: SparkSession) -> list[str]:
        """Archived days not yet counted, in order of time."""
        days = {name.rsplit("=", 1)[1] for name in self.archive.days(spark)}
        return [d for d in sorted(days) if not any(
            name.endswith(".parquet") for name in fs.list_names(spark, self.folder(d)))]

    def count_day(self, spark: SparkSession, day: str) -> None:
        """Hand the counts of one archived day to the query."""
        records = self.archive.stored(spark).where(
            (F.col("day") == F.lit(day).cast("date")) & F.col("topic").isin(list(TRIP_TOPICS)))
        old = records.join(self.ends, PARTITION).where(F.col("offset") <= F.col("last_offset"))
        counts = (decoding.trip_arrivals(old).groupBy(F.window("arrival_ts", self.size).alias("w"), LOCATION)
                  .agg(F.count(F.lit(1)).alias("pickup_count")))
        # One file, which appears whole: a day's windows and locations are few.
        (counts.select(F.col("w.start").alias("arrival_ts"), LOCATION, "pickup_count")
         .repartition(1).write.mode("append").parquet(self.folder(day)))

    def finish(self, spark: SparkSession) -> None:
        """Count all missing days; from then on the topics alone decide when windows close."""
        for day in self.missing_days(spark):
            self.count_day(spark, day)
        self.clock.advance(spark)


def counted_days(spark: SparkSession, run: Run, clock: Clock, lateness: str) -> DataFrame:
    """The counts that ``Backfill.count_day`` hands on, as a stream."""
    fs.make_dirs(spark, run.path("counted-days"))
    days = (spark.readStream.schema(COUNTED_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(run.path("counted-days")))
    return with_clock(days, "arrival_ts", lateness, clock.stream(spark))


def publish_counts(counts: DataFrame, size: str, results: TopicStore, checkpoint: str) -> StreamingQuery:
    """Add up counts per window and location, and publish each window when it closes."""
    records = stages.window_result_records(popularity.window_sums(counts, "arrival_ts", size),
                                           COUNTS_TOPIC, COUNT_COLUMNS)
    return results.write_stream(records, COUNTS_TOPIC, checkpoint).start()


def start_counts_from_archive(spark: SparkSession, archive: MessageArchive, live: TopicStore,
                              results: TopicStore, run: Run, size: str,
                              lateness: str = TOPIC_LATENESS, name: str = "counts") -> Backfill:
    """Start counting trips per window and location, to the counts topic of ``results``.

    ``Backfill.finish`` then feeds the archive to the query.  A restart with the same
    ``run`` folder goes on where both had stopped.
    """
    ends = handover(spark, archive, run)
    if not fs.list_names(spark, f"{run.checkpoint(name)}/commits"):
        check_no_gap(spark, live, ends)
    past_clock, clock = run.clock(f"{name}-archive"), run.clock(name)
    past = counted_days(spark, run, past_clock, lateness)
    trips = decoding.trip_arrivals(live.read_stream(spark, TRIP_TOPICS), keep=(*PARTITION, "offset"))
    # Messages that the archive has as well still tell how far the topic has been read.
    trips = with_clock(trips, "arrival_ts", lateness, clock.stream(spark))
    # As in ``with_clock``, the condition names the time, so that markers reach the watermark.
    is_new = F.col("offset") > F.coalesce(F.col("last_offset"), F.lit(-1))
    new = trips.join(ends, PARTITION, "left").where(F.when(is_new, F.col("arrival_ts")).isNotNull())
    both = past.unionByName(new.select("arrival_ts", LOCATION, F.lit(1).cast("long").alias("pickup_count")))
    query = publish_counts(both, size, results, run.checkpoint(name))
    return Backfill(archive, ends, run, size, Stage(query, clock), past_clock)


def recount_archive(spark: SparkSession, archive: MessageArchive, results: TopicStore, run: Run,
                    count_window: str, sum_window: str) -> list[Stage]:
    """Publish the counts of all archived trips and the sums of these counts, day by day.

    Covers the messages that the archive holds when the run first starts.  A restart with
    the same ``run`` folder goes on with the first day that is missing.
    """
    clock = run.clock("counts")
    query = publish_counts(counted_days(run.session, run, clock, IN_ORDER), count_window, results,
                           run.checkpoint("counts"))
    counting = Backfill(archive, handover(spark, archive, run), run, count_window, Stage(query, clock), clock)
    both = [counting.stage, start_sum_stage(run.session, results, run, sum_window, lateness=IN_ORDER,
                                            by_window_end=True)]
    try:
        for day in counting.missing_days(spark):
            counting.count_day(spark, day)
            for stage in both:
                drain(stage.query)
        run_to_end(spark, both)
    finally:
        for stage in both:
            stage.query.stop()
    return both


def hourly_sums_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the trip topics, then recount the archive: hourly sums of its 10-minute counts."""
    run = Run(spark, "recount")
    folder = run.path("archive")
    run_to_end(spark, [start_archive(run.session, trip_store(data_dir, run), run, folder, TRIP_TOPICS)])
    results = FileTopics(root=run.path("results"))
    recount_archive(spark, MessageArchive(folder), results, run, "10 minutes", "60 minutes")
    return read_sums_topic(spark, results)
