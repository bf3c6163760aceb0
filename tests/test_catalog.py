"""Declared tables: names, column order and type names."""

from curbside.plans import catalog

EXPECTED = [
    ("fhv_trips", 1, "pickup_location_id", "int"),
    ("fhv_trips", 2, "pickup_datetime", "timestamp_ntz"),
    ("fhv_trips", 3, "proctime", "timestamp"),
    ("green_trips", 1, "pickup_location_id", "int"),
    ("green_trips", 2, "pickup_datetime", "timestamp_ntz"),
    ("green_trips", 3, "proctime", "timestamp"),
    ("popular_pickup_location", 1, "window_start", "timestamp_ntz"),
    ("popular_pickup_location", 2, "window_end", "timestamp_ntz"),
    ("popular_pickup_location", 3, "pickup_location_id", "int"),
    ("popular_pickup_location", 4, "pickup_count", "bigint"),
    ("top_pickup_location", 1, "pickup_location_id", "int"),
    ("top_pickup_location", 2, "pickup_count", "bigint"),
    ("top_pickup_location", 3, "window_start", "timestamp_ntz"),
    ("top_pickup_location", 4, "window_end", "timestamp_ntz"),
]


def test_describe_lists_the_declared_columns(spark, small_dir):
    got = [tuple(r) for r in catalog.describe_trip_tables(spark, small_dir).collect()]
    assert got == EXPECTED


def test_sql_over_views_keeps_the_current_database(spark, small_dir):
    before = spark.catalog.currentDatabase()
    catalog.sql_over_views(spark, small_dir).count()
    assert spark.catalog.currentDatabase() == before
    assert spark.catalog.databaseExists("tripsdb")


def test_dropping_a_declaration_leaves_the_data(spark, small_dir):
    from curbside.plans.common import data_topics
    store = data_topics(small_dir)
    catalog.declare_trip_tables(spark, store)
    before = spark.table("fhv_trips").count()
    catalog.drop_declarations(spark, ["fhv_trips"])
    assert not spark.catalog.tableExists("fhv_trips")
    catalog.declare_trip_tables(spark, store)
    assert spark.table("fhv_trips").count() == before


def test_sql_over_streaming_tables_follows_the_topics(spark, small_dir, tmp_path):
    from curbside.plans.common import data_topics
    from curbside.plans.trip_counts import decode_trips_lenient
    session = spark.newSession()
    catalog.declare_trip_tables(session, data_topics(small_dir), streaming=True)
    trips = session.sql("SELECT pickup_location_id FROM fhv_trips UNION ALL "
                        "SELECT pickup_location_id FROM green_trips")
    assert trips.isStreaming
    query = (trips.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == decode_trips_lenient(
        spark, small_dir).count()
