"""Jobs over raw CSV trip rows: cleaning, quarantine reports and publishing.

The ``fhv_trip_rows`` and ``green_trip_rows`` tables hold the CSV lines as an
all-text table; ``sources.csv_files`` reads the same rows from gzip CSV files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import cleaning, decoding
from curbside.operators.publishing import FEED_TOPICS, feed_topics, publish_records
from curbside.runtime import new_run_dir
from curbside.schemas import CSV_SCHEMAS, FHV_CSV_SCHEMA, TRIP_TOPICS
from curbside.sources.csv_files import read_csv
from curbside.sources.tables import FHV_TRIP_ROWS, GREEN_TRIP_ROWS, read_table
from curbside.sources.topics import FileTopics, TopicStore


def clean_fhv_trips_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHV rows with an integer location; bad times become NULL."""
    return cleaning.clean_lenient(read_table(spark, data_dir, FHV_TRIP_ROWS), "fhv")


def clean_green_trips_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green rows with an integer location; bad fields become NULL."""
    return cleaning.clean_lenient(read_table(spark, data_dir, GREEN_TRIP_ROWS), "green")


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both feeds that have a location but fail strict conversion."""
    fhv = cleaning.rejected(read_table(spark, data_dir, FHV_TRIP_ROWS), "fhv")
    green = cleaning.rejected(read_table(spark, data_dir, GREEN_TRIP_ROWS), "green")
    return fhv.unionByName(green)


def publish_feed(rows: DataFrame, feed: str, store: TopicStore) -> None:
    """Publish one feed: trip messages and quarantined lines, in one job."""
    store.write_all(publish_records(rows, feed), feed_topics(feed))


def publish_feeds(feeds: dict[str, DataFrame], store: TopicStore) -> None:
    """Publish several feeds at once, one Spark job per feed.

    The jobs run concurrently from separate threads; if any feed fails, the
    error is raised after all of them have finished.
    """
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        futures = {feed: pool.submit(publish_feed, rows, feed, store)
                   for feed, rows in feeds.items()}
    errors = {feed: f.exception() for feed, f in futures.items() if f.exception()}
    if errors:
        raise RuntimeError(f"publishing failed for {sorted(errors)}: {errors}")


def published_trips(spark: SparkSession, store: TopicStore, feed: str) -> DataFrame:
    """The trips on a feed's topic, every field typed."""
    records = store.read(spark, [FEED_TOPICS[feed]])
    trips = decoding.fhv_messages(records) if feed == "fhv" else decoding.green_messages(records)
    return trips.drop("partition", "offset")


def publish_and_read(spark: SparkSession, rows: DataFrame, feed: str) -> DataFrame:
    """Publish rows to a new file-backed topic; the topic read back."""
    store = FileTopics(root=new_run_dir(spark, f"publish-{feed}"))
    publish_feed(rows, feed, store)
    return published_trips(spark, store, feed)


def publish_csv_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Publish the CSV files of a feed (bad lines quarantined); the topic read back."""
    return publish_and_read(spark, read_csv(spark, path, CSV_SCHEMAS[feed]), feed)


def publish_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish FHV rows to fhv-trips (bad lines quarantined); the topic read back."""
    return publish_and_read(spark, read_table(spark, data_dir, FHV_TRIP_ROWS), "fhv")


def publish_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish green rows to green-trips (bad lines quarantined); the topic read back."""
    return publish_and_read(spark, read_table(spark, data_dir, GREEN_TRIP_ROWS), "green")


def publish_trip_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds concurrently; both topics read back."""
    store = FileTopics(root=new_run_dir(spark, "publish-feeds"))
    publish_feeds({"fhv": read_table(spark, data_dir, FHV_TRIP_ROWS),
                   "green": read_table(spark, data_dir, GREEN_TRIP_ROWS)}, store)
    trips = decoding.published_times(store.read(spark, TRIP_TOPICS))
    return trips.select("topic", "pickup_location_id", "pickup_datetime", "dropoff_datetime")


def scan_fhv_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All FHV lines of the gzip CSV files in a folder, as text columns."""
    return read_csv(spark, folder, FHV_CSV_SCHEMA)
