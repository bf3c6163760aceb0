"""Data-quality reports on the ingest and the topics.

* ``quarantine_summary``: how many raw lines each feed quarantines, by the
  first field that failed strict conversion -- the numbers to watch when a
  source changes its format.
* ``redelivery_report``: per topic partition, how many messages it holds and
  how many are re-sent copies (same value as a message at a lower offset) --
  the input to choosing between at-least-once and de-duplicated roll-ups.
* ``audit_hourly_sums``: published hourly sums beside the published 10-minute
  counts they were made from; a difference is a lost, doubled or stray result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import decoding
from curbside.operators.popularity import LOCATION
from curbside.operators.redelivery import first_copies
from curbside.plans import ingest
from curbside.plans.common import counts_records, sums_records, trip_records
from curbside.plans.ingest_sql import CSV_REJECTS_SQL
from curbside.plans.result_topics import DECODED_WINDOW_COUNTS_SQL

QUARANTINE_SUMMARY_SQL = f"""WITH rejects AS ({CSV_REJECTS_SQL})
SELECT feed, failed_field, count(*) AS lines FROM rejects GROUP BY ALL"""

REDELIVERY_REPORT_SQL = """WITH copies AS (
  SELECT topic, "partition", count(*) AS n FROM trip_messages
  WHERE octet_length(value) > 0 GROUP BY topic, "partition", value
)
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS messages,
       CAST(sum(n - 1) AS BIGINT) AS resent_copies, count(*) AS distinct_values
FROM copies GROUP BY ALL"""


def _first_results_sql(table: str) -> str:
    decoded = DECODED_WINDOW_COUNTS_SQL.replace("pickup_count_messages", table)
    return f"""(SELECT DISTINCT * FROM ({decoded}) JOIN (
  SELECT topic, "partition", min("offset") AS "offset" FROM {table}
  GROUP BY topic, "partition", value) USING (topic, "partition", "offset"))"""


HOURLY_SUM_DIFFERENCES_SQL = f"""WITH made AS (
  SELECT date_trunc('hour', window_end) AS window_start, pickup_location_id,
         pickup_count AS expected, NULL AS published
  FROM {_first_results_sql("pickup_count_messages")} WHERE window_end IS NOT NULL
  UNION ALL
  SELECT window_start, pickup_location_id, NULL, pickup_count
  FROM {_first_results_sql("pickup_sum_messages")} WHERE window_start IS NOT NULL
)
SELECT window_start, pickup_location_id, CAST(sum(expected) AS BIGINT) AS expected_count,
       CAST(sum(published) AS BIGINT) AS published_count,
       CAST(coalesce(sum(published), 0) - coalesce(sum(expected), 0) AS BIGINT) AS difference
FROM made GROUP BY ALL"""


def audit_hourly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published hourly sums against the 10-minute counts emitted in that hour.

    Re-sent messages count once.  A side without a count is NULL.
    """
    counts = decoding.window_results(first_copies(counts_records(spark, data_dir)), keep=())
    sums = decoding.window_results(first_copies(sums_records(spark, data_dir)), keep=())
    none = F.lit(None).cast("bigint")
    # Both sides meet in one grouping, in which NULL locations match.
    sides = (counts.where("window_end IS NOT NULL")
             .select(F.window("window_end", "1 hour").getField("start").alias("window_start"),
                     LOCATION, F.col("pickup_count").alias("expected"), none.alias("published"))
             .unionByName(sums.where("window_start IS NOT NULL")
                          .select("window_start", LOCATION, none.alias("expected"),
                                  F.col("pickup_count").alias("published"))))
    both = sides.groupBy("window_start", LOCATION).agg(
        F.sum("expected").alias("expected_count"), F.sum("published").alias("published_count"))
    return both.withColumn("difference", F.coalesce("published_count", F.lit(0))
                           - F.coalesce("expected_count", F.lit(0)))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per feed and first failing field."""
    return (ingest.csv_reject_report(spark, data_dir)
            .groupBy("feed", "failed_field").agg(F.count(F.lit(1)).alias("lines")))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, re-sent copies and distinct values per trip-topic partition.

    NULL and empty values carry no trip and are not counted.  Copies are grouped
    on a digest of their value, which keeps long values out of the shuffle.
    """
    per_value = (trip_records(spark, data_dir).where(F.octet_length("value") > 0)
                 .groupBy("topic", "partition", F.sha2("value", 256).alias("digest")).agg(F.count(F.lit(1)).alias("n")))
    return per_value.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"), F.sum(F.col("n") - 1).alias("resent_copies"),
        F.count(F.lit(1)).alias("distinct_values"))
