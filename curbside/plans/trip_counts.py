"""Batch analytics over the trip topics: counts, roll-ups, rankings, sketches.

Every job decodes the ``fhv-trips`` and ``green-trips`` records leniently and
windows on the arrival time (the record timestamp), as the streaming stages
do, so batch and stream agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import approximate, decoding, popularity, ranking
from curbside.plans.common import arrivals, trip_records
from curbside.schemas import FHV_TOPIC, GREEN_TOPIC

# Leniently decoded trip messages as DuckDB SQL over the record table; the
# building block of the expected-result SQL below.
DECODED_TRIPS_SQL = """
decoded AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrival, j,
         CASE WHEN json_type(j, '$.pickup_location_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.pickup_location_id') AS INTEGER) END
           AS pickup_location_id
  FROM (SELECT *, decode(value) AS j FROM trip_messages WHERE value IS NOT NULL)
  WHERE j <> '' AND (CASE WHEN json_valid(j) THEN json_type(j) END) = 'OBJECT'
)"""


def _counts_sql(minutes: int, where: str = "TRUE") -> str:
    return f"""WITH {DECODED_TRIPS_SQL}
SELECT time_bucket(INTERVAL '{minutes} minutes', arrival, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '{minutes} minutes', arrival, TIMESTAMP '1970-01-01')
         + INTERVAL '{minutes} minutes' AS window_end,
       pickup_location_id, count(*) AS pickup_count
FROM decoded WHERE {where} GROUP BY ALL"""


TRIP_COUNTS_PER_10_MINUTES_SQL = _counts_sql(10)
TRIP_COUNTS_PER_MINUTE_SQL = _counts_sql(1)
TRIP_COUNTS_PER_3_MINUTES_SQL = _counts_sql(3)
TRIP_COUNTS_PER_DAY_SQL = _counts_sql(1440)
TRIP_COUNTS_PER_30_MINUTES_SQL = _counts_sql(30)

FHV_TRIP_COUNTS_PER_MINUTE_SQL = f"""WITH {DECODED_TRIPS_SQL}
SELECT time_bucket(INTERVAL '1 minute', arrival, TIMESTAMP '1970-01-01') AS window_start,
       pickup_location_id, count(*) AS pickup_count
FROM decoded WHERE topic = 'fhv-trips' GROUP BY ALL"""

FEED_TRIP_COUNTS_PER_10_MINUTES_SQL = f"""WITH {DECODED_TRIPS_SQL}
SELECT time_bucket(INTERVAL '10 minutes', arrival, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '10 minutes', arrival, TIMESTAMP '1970-01-01')
         + INTERVAL '10 minutes' AS window_end,
       CASE topic WHEN 'fhv-trips' THEN 'fhv' ELSE 'green' END AS feed,
       pickup_location_id, count(*) AS pickup_count
FROM decoded GROUP BY ALL"""

PICKUP_TIME_COUNTS_PER_10_MINUTES_SQL = f"""WITH {DECODED_TRIPS_SQL},
timed AS (
  SELECT pickup_location_id,
         CASE WHEN json_type(j, '$.pickup_datetime') = 'VARCHAR'
               AND regexp_full_match(j ->> '$.pickup_datetime',
                                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_CAST(replace(j ->> '$.pickup_datetime', 'T', ' ') AS TIMESTAMP) END AS pickup
  FROM decoded
)
SELECT time_bucket(INTERVAL '10 minutes', pickup, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '10 minutes', pickup, TIMESTAMP '1970-01-01')
         + INTERVAL '10 minutes' AS window_end,
       pickup_location_id, count(*) AS pickup_count
FROM timed WHERE pickup IS NOT NULL GROUP BY ALL"""


def _rollup_sql(inner: int, outer: int, anchor: str) -> str:
    inner_start = f"time_bucket(INTERVAL '{inner} minutes', arrival, TIMESTAMP '1970-01-01')"
    anchor_ts = inner_start if anchor == "start" else f"{inner_start} + INTERVAL '{inner} minutes'"
    return f"""WITH {DECODED_TRIPS_SQL},
anchored AS (SELECT pickup_location_id, {anchor_ts} AS anchor FROM decoded)
SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS pickup_count,
       time_bucket(INTERVAL '{outer} minutes', anchor, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '{outer} minutes', anchor, TIMESTAMP '1970-01-01')
         + INTERVAL '{outer} minutes' AS window_end
FROM anchored GROUP BY ALL"""


ROLLUP_10_TO_60_MINUTES_AT_WINDOW_END_SQL = _rollup_sql(10, 60, "end")
ROLLUP_10_TO_60_MINUTES_AT_WINDOW_START_SQL = _rollup_sql(10, 60, "start")
ROLLUP_3_TO_20_MINUTES_AT_WINDOW_END_SQL = _rollup_sql(3, 20, "end")

_RANKED_SQL = """WITH {decoded},
counts AS (
  SELECT time_bucket(INTERVAL '{m} minutes', arrival, TIMESTAMP '1970-01-01') AS window_start,
         pickup_location_id, count(*) AS pickup_count
  FROM decoded GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start
             ORDER BY pickup_count DESC, pickup_location_id ASC NULLS LAST) AS rank
  FROM counts
)"""

BUSIEST_LOCATION_PER_30_MINUTES_SQL = _RANKED_SQL.format(decoded=DECODED_TRIPS_SQL, m=30) + """
SELECT window_start, window_start + INTERVAL '30 minutes' AS window_end,
       pickup_location_id, pickup_count
FROM ranked WHERE rank = 1"""

TOP_3_LOCATIONS_PER_HOUR_SQL = _RANKED_SQL.format(decoded=DECODED_TRIPS_SQL, m=60) + """
SELECT window_start, window_start + INTERVAL '60 minutes' AS window_end,
       CAST(rank AS INTEGER) AS rank, pickup_location_id, pickup_count
FROM ranked WHERE rank <= 3"""

DECODED_TRIPS_WITH_PICKUP_TIME_SQL = f"""WITH {DECODED_TRIPS_SQL}
SELECT topic, "partition", "offset", arrival AS arrival_ts, pickup_location_id,
       CASE WHEN json_type(j, '$.pickup_datetime') = 'VARCHAR'
             AND regexp_full_match(j ->> '$.pickup_datetime',
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(replace(j ->> '$.pickup_datetime', 'T', ' ') AS TIMESTAMP) END
         AS pickup_datetime
FROM decoded"""


def popularity_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of both feeds per 10-minute arrival window and location."""
    return popularity.window_counts(arrivals(spark, data_dir), "arrival_ts", "10 minutes")


def popularity_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of both feeds per 1-minute arrival window and location."""
    return popularity.window_counts(arrivals(spark, data_dir), "arrival_ts", "1 minute")


def popularity_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of both feeds per 3-minute arrival window and location."""
    return popularity.window_counts(arrivals(spark, data_dir), "arrival_ts", "3 minutes")


def fhv_popularity_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHV trips alone per 1-minute arrival window and location, no window end."""
    counts = popularity.window_counts(arrivals(spark, data_dir, [FHV_TOPIC]),
                                      "arrival_ts", "1 minute")
    return counts.drop("window_end")


def feed_popularity_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 10-minute arrival window, feed and location."""
    trips = arrivals(spark, data_dir).withColumn(
        "feed", F.when(F.col("topic") == F.lit(FHV_TOPIC), F.lit("fhv")).otherwise(F.lit("green")))
    return popularity.window_counts(trips, "arrival_ts", "10 minutes",
                                    keys=("feed", "pickup_location_id"))


def daily_location_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per UTC day of arrival and location."""
    return popularity.daily_counts(arrivals(spark, data_dir))


def popularity_pickup_time_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 10-minute window of their own pickup time (no time zone)."""
    trips = decoding.timed_trips(trip_records(spark, data_dir))
    return popularity.window_counts(trips, "pickup_datetime", "10 minutes", instant=False)


def rollup_10m_60m_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute counts summed per hour containing each count's window end."""
    return popularity.rollup_counts(arrivals(spark, data_dir), "arrival_ts",
                                    "10 minutes", "60 minutes", place="end")


def rollup_10m_60m_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute counts summed per hour containing each count's own window."""
    return popularity.rollup_counts(arrivals(spark, data_dir), "arrival_ts",
                                    "10 minutes", "60 minutes", place="start")


def rollup_3m_20m_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-minute counts summed per 20-minute window containing each window end."""
    return popularity.rollup_counts(arrivals(spark, data_dir), "arrival_ts",
                                    "3 minutes", "20 minutes", place="end")


def rank_as_written_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-minute counts numbered within (window, location), keeping row one."""
    counts = popularity.window_counts(arrivals(spark, data_dir), "arrival_ts", "30 minutes")
    return ranking.rank_within(counts, ["window_start", "pickup_location_id"])


def busiest_location_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest location of each 30-minute arrival window."""
    counts = popularity.window_counts(arrivals(spark, data_dir), "arrival_ts", "30 minutes")
    return ranking.busiest(counts)


def top3_locations_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest locations of each hour, ranked."""
    counts = popularity.window_counts(arrivals(spark, data_dir), "arrival_ts", "60 minutes")
    return ranking.top_k(counts, 3)


def approx_distinct_locations_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct active locations per hour."""
    return approximate.approx_distinct_per_window(arrivals(spark, data_dir), "arrival_ts",
                                                  "60 minutes")


def approx_top_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate busiest locations per UTC day of arrival."""
    return approximate.heavy_hitters_per_day(arrivals(spark, data_dir))


def decode_trips_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location, pickup time and arrival time per decodable trip message."""
    out = decoding.trip_keys(trip_records(spark, data_dir))
    return out.select("topic", "partition", "offset", "arrival_ts", "pickup_location_id",
                      "pickup_datetime")


def decode_fhv_messages_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the fhv-trips messages, typed, with partition and offset."""
    return decoding.fhv_messages(trip_records(spark, data_dir, [FHV_TOPIC]))


def decode_green_messages_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the green-trips messages, typed, with partition and offset."""
    return decoding.green_messages(trip_records(spark, data_dir, [GREEN_TOPIC]))


def strict_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip messages strict decoding rejects, and why."""
    return decoding.strict_rejects(trip_records(spark, data_dir))


def sql_popularity_10m_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decoded 10-minute counts; evaluation fails on a rejected message."""
    trips = decoding.strict_trips(trip_records(spark, data_dir))
    return popularity.window_counts(trips, "arrival_ts", "10 minutes")


TRIP_TOTALS_PER_LOCATION_SQL = f"""WITH {DECODED_TRIPS_SQL}
SELECT pickup_location_id, count(*) AS total_pickup_count FROM decoded GROUP BY ALL"""


BUSIEST_LOCATION_PER_DAY_AND_FEED_SQL = f"""WITH {DECODED_TRIPS_SQL},
counts AS (
  SELECT time_bucket(INTERVAL '1 day', arrival, TIMESTAMP '1970-01-01') AS window_start,
         CASE topic WHEN 'fhv-trips' THEN 'fhv' ELSE 'green' END AS feed,
         pickup_location_id, count(*) AS pickup_count
  FROM decoded GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, feed
             ORDER BY pickup_count DESC, pickup_location_id ASC NULLS LAST) AS rank
  FROM counts
)
SELECT window_start, window_start + INTERVAL '1 day' AS window_end, feed,
       pickup_location_id, pickup_count
FROM ranked WHERE rank = 1"""


def busiest_location_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest location of each UTC day of arrival, per feed."""
    trips = arrivals(spark, data_dir).withColumn(
        "feed", F.when(F.col("topic") == F.lit(FHV_TOPIC), F.lit("fhv")).otherwise(F.lit("green")))
    counts = popularity.window_counts(trips, "arrival_ts", "1 day",
                                      keys=("feed", "pickup_location_id"))
    best = ranking.busiest(counts, window_keys=("window_start", "window_end", "feed"))
    return best.select("window_start", "window_end", "feed", "pickup_location_id", "pickup_count")
