"""Batch jobs over the window-result topics.

``popular-pickup-location`` carries stage-1 window counts and
``top-pickup-location`` stage-2 window sums.  Roll-ups window on the record
timestamp -- the time a result arrived -- and ignore the window fields inside
the value, as a downstream stage reading the topic does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import decoding, popularity
from curbside.operators.redelivery import first_copies
from curbside.plans.common import counts_records, sums, sums_records
from curbside.runtime import new_run_dir
from curbside.sources.jdbc import replace_table, read_jdbc_table

# Leniently decoded window-result messages, as DuckDB SQL over a record table.
def _decoded_results_sql(table: str) -> str:
    return f"""decoded AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrival, j,
         CASE WHEN json_type(j, '$.pickup_location_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.pickup_location_id') AS INTEGER) END
           AS pickup_location_id,
         CASE WHEN json_type(j, '$.pickup_count') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.pickup_count') AS BIGINT) END AS pickup_count
  FROM (SELECT *, decode(value) AS j FROM {table} WHERE value IS NOT NULL)
  WHERE j <> '' AND (CASE WHEN json_valid(j) THEN json_type(j) END) = 'OBJECT'
)"""


def _sums_sql(table: str, minutes: int) -> str:
    return f"""WITH {_decoded_results_sql(table)}
SELECT pickup_location_id, CAST(sum(pickup_count) AS BIGINT) AS pickup_count,
       time_bucket(INTERVAL '{minutes} minutes', arrival, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '{minutes} minutes', arrival, TIMESTAMP '1970-01-01')
         + INTERVAL '{minutes} minutes' AS window_end
FROM decoded GROUP BY ALL"""


COUNT_SUMS_PER_HOUR_SQL = _sums_sql("pickup_count_messages", 60)
COUNT_SUMS_PER_20_MINUTES_SQL = _sums_sql("pickup_count_messages", 20)

COUNT_SUMS_PER_HOUR_FIRST_COPIES_SQL = f"""WITH firsts AS (
  SELECT topic, "partition", value, arg_min("timestamp", "offset") AS "timestamp",
         min("offset") AS "offset"
  FROM pickup_count_messages GROUP BY topic, "partition", value
), {_decoded_results_sql('firsts')}
SELECT pickup_location_id, CAST(sum(pickup_count) AS BIGINT) AS pickup_count,
       time_bucket(INTERVAL '60 minutes', arrival, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '60 minutes', arrival, TIMESTAMP '1970-01-01')
         + INTERVAL '60 minutes' AS window_end
FROM decoded GROUP BY ALL"""

TOTALS_PER_LOCATION_SQL = f"""WITH {_decoded_results_sql('pickup_sum_messages')}
SELECT pickup_location_id, CAST(sum(pickup_count) AS BIGINT) AS total_pickup_count
FROM decoded GROUP BY ALL"""

TOTALS_PER_LOCATION_FIRST_COPIES_SQL = f"""WITH firsts AS (
  SELECT topic, "partition", value, arg_min("timestamp", "offset") AS "timestamp",
         min("offset") AS "offset"
  FROM pickup_sum_messages GROUP BY topic, "partition", value
), {_decoded_results_sql('firsts')}
SELECT pickup_location_id, CAST(sum(pickup_count) AS BIGINT) AS total_pickup_count
FROM decoded GROUP BY ALL"""

DECODED_WINDOW_COUNTS_SQL = f"""WITH {_decoded_results_sql('pickup_count_messages')}
SELECT topic, "partition", "offset",
       CASE WHEN json_type(j, '$.window_start') = 'VARCHAR'
             AND regexp_full_match(j ->> '$.window_start',
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(replace(j ->> '$.window_start', 'T', ' ') AS TIMESTAMP) END AS window_start,
       CASE WHEN json_type(j, '$.window_end') = 'VARCHAR'
             AND regexp_full_match(j ->> '$.window_end',
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(replace(j ->> '$.window_end', 'T', ' ') AS TIMESTAMP) END AS window_end,
       pickup_location_id, pickup_count
FROM decoded"""


def decode_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window bounds, location and count per window-count message."""
    out = decoding.window_results(counts_records(spark, data_dir))
    return out.select("topic", "partition", "offset", "window_start", "window_end",
                      "pickup_location_id", "pickup_count")


def count_sums(spark: SparkSession, data_dir: str, size: str) -> DataFrame:
    """Window counts summed per ``size`` window of their arrival and location."""
    counts = decoding.result_counts(counts_records(spark, data_dir))
    return popularity.window_sums(counts, "timestamp", size)


def rollup_60m_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts summed per hour of their arrival and location."""
    return count_sums(spark, data_dir, "60 minutes")


def rollup_20m_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts summed per 20 minutes of their arrival and location."""
    return count_sums(spark, data_dir, "20 minutes")


def rollup_dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sums of window counts, each re-sent message counted once."""
    counts = decoding.result_counts(first_copies(counts_records(spark, data_dir)))
    return popularity.window_sums(counts, "timestamp", "60 minutes")


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total pickups per location over all window sums."""
    return popularity.location_totals(sums(spark, data_dir))


def location_totals_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per location, each re-sent window-sum message counted once."""
    return popularity.location_totals(
        decoding.result_counts(first_copies(sums_records(spark, data_dir))))


TOTALS_CSV_SCHEMA = "pickup_location_id INT, total_pickup_count BIGINT"


def export_totals_csv(totals: DataFrame, folder: str) -> None:
    """Write location and total as CSV: no header, no index column.

    The folder must not exist yet; an export never replaces earlier files.
    """
    totals.select("pickup_location_id", "total_pickup_count").write \
        .option("header", "false").csv(folder)


def py_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per location, exported as headerless CSV and read back."""
    folder = new_run_dir(spark, "totals-csv")
    export_totals_csv(location_totals(spark, data_dir), folder)
    return spark.read.schema(TOTALS_CSV_SCHEMA).option("header", "false").csv(folder)


def jdbc_totals_export(spark: SparkSession, data_dir: str, url: str, table: str,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Replace a database table with the totals per location and read it back."""
    replace_table(location_totals(spark, data_dir), url, table, properties)
    return read_jdbc_table(spark, url, table, properties)

DECODED_WINDOW_SUMS_SQL = f"""WITH {_decoded_results_sql('pickup_sum_messages')}
SELECT pickup_location_id, pickup_count,
       CASE WHEN json_type(j, '$.window_start') = 'VARCHAR'
             AND regexp_full_match(j ->> '$.window_start',
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(replace(j ->> '$.window_start', 'T', ' ') AS TIMESTAMP) END AS window_start,
       CASE WHEN json_type(j, '$.window_end') = 'VARCHAR'
             AND regexp_full_match(j ->> '$.window_end',
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(replace(j ->> '$.window_end', 'T', ' ') AS TIMESTAMP) END AS window_end
FROM decoded"""
