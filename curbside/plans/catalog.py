"""Named tables in a trips database, and SQL text over them.

The trip tables are declared as views over the topic records, with the two
declared columns plus ``proctime``, the arrival time.  Replacing a view never
touches the records it reads, so dropping a declaration leaves the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.windows import instant_to_utc_wall_clock
from curbside.operators import decoding
from curbside.plans.common import data_topics
from curbside.runtime import new_run_dir
from curbside.schemas import (COUNTS_TOPIC, DECLARED_TABLES, FHV_TOPIC, GREEN_TOPIC,
                              SUMS_TOPIC)
from curbside.sources.topics import TopicStore

DATABASE = "tripsdb"

# The two counting stages as SQL over the declared tables; ``:size`` is the window's length.
TRIPS_PER_WINDOW_SQL = """
SELECT window.start AS window_start, window.end AS window_end, pickup_location_id,
       count(*) AS pickup_count
FROM (TABLE fhv_trips UNION ALL TABLE green_trips)
GROUP BY window(proctime, :size), pickup_location_id"""
SUMS_PER_WINDOW_SQL = """
SELECT pickup_location_id, sum(pickup_count) AS pickup_count,
       window.start AS window_start, window.end AS window_end
FROM popular_pickup_location
GROUP BY window(proctime, :size), pickup_location_id"""


def use_database(spark: SparkSession, name: str = DATABASE, location: str | None = None) -> None:
    """Create the database if it is missing, and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} COMMENT 'Pickups by location'{where}")
    spark.sql(f"USE {name}")


def declare_trip_tables(spark: SparkSession, store: TopicStore, streaming: bool = False) -> None:
    """Declare (or replace) fhv_trips and green_trips over their topics.

    SQL over ``streaming`` tables is a stream that follows the topics.
    """
    read = store.read_stream if streaming else store.read
    for view, topic in (("fhv_trips", FHV_TOPIC), ("green_trips", GREEN_TOPIC)):
        trips = decoding.trip_keys(read(spark, [topic]), keep=())
        trips.select("pickup_location_id", "pickup_datetime",
                     F.col("arrival_ts").alias("proctime")).createOrReplaceTempView(view)


def drop_declarations(spark: SparkSession, names=tuple(DECLARED_TABLES)) -> None:
    """Drop table declarations; the topics they were declared over are untouched."""
    for name in names:
        spark.catalog.dropTempView(name)


def declare_result_tables(spark: SparkSession, store: TopicStore, streaming: bool = False) -> None:
    """Declare popular_pickup_location and top_pickup_location over their topics."""
    read = store.read_stream if streaming else store.read
    counts = decoding.window_results(read(spark, [COUNTS_TOPIC]), keep=())
    counts.select("window_start", "window_end", "pickup_location_id", "pickup_count") \
        .createOrReplaceTempView("popular_pickup_location")
    tops = decoding.window_results(read(spark, [SUMS_TOPIC]), keep=())
    tops.select("pickup_location_id", "pickup_count", "window_start", "window_end") \
        .createOrReplaceTempView("top_pickup_location")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-minute stage-1 count, as SQL text over declared tables in tripsdb.

    The session's current database is restored afterwards.
    """
    previous = spark.catalog.currentDatabase()
    use_database(spark, location=new_run_dir(spark, "tripsdb"))
    try:
        declare_trip_tables(spark, data_topics(data_dir))
        for view in ("fhv_trips", "green_trips"):
            spark.table(view).printSchema()
        counts = spark.sql(TRIPS_PER_WINDOW_SQL, {"size": "10 minutes"})
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return counts.select(instant_to_utc_wall_clock(F.col("window_start")).alias("window_start"),
                         instant_to_utc_wall_clock(F.col("window_end")).alias("window_end"),
                         "pickup_location_id", "pickup_count")


def describe_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the four declared tables, in declaration order."""
    store = data_topics(data_dir)
    declare_trip_tables(spark, store)
    declare_result_tables(spark, store)
    rows = []
    for table in DECLARED_TABLES:
        fields = spark.table(table).schema.fields
        for i, f in enumerate(fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString()))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("ordinal", T.IntegerType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)
