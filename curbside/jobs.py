"""The catalogue of runnable jobs, by plain name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbside.plans import (balance, catalog, delays, forecast, ingest, quality, result_topics,
                            trip_counts)
from curbside.streaming import archive, backfill, corrections, sql_stages
from curbside.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # ingest
    "clean-fhv": ingest.clean_fhv_trips_lenient,
    "clean-green": ingest.clean_green_trips_lenient,
    "csv-rejects": ingest.csv_reject_report,
    "publish-fhv": ingest.publish_fhv_trips,
    "publish-green": ingest.publish_green_trips,
    "publish-feeds": ingest.publish_trip_feeds,
    # decoding
    "decode-trips": trip_counts.decode_trips_lenient,
    "decode-fhv": trip_counts.decode_fhv_messages_full,
    "decode-green": trip_counts.decode_green_messages_full,
    "decode-window-counts": result_topics.decode_window_counts,
    "strict-rejects": trip_counts.strict_decode_rejects,
    # counts, roll-ups, rankings
    "popularity-1m": trip_counts.popularity_1m,
    "popularity-3m": trip_counts.popularity_3m,
    "popularity-10m": trip_counts.popularity_10m,
    "fhv-popularity-1m": trip_counts.fhv_popularity_1m,
    "feed-popularity-10m": trip_counts.feed_popularity_10m,
    "daily-popularity": trip_counts.daily_location_popularity,
    "pickup-time-popularity-10m": trip_counts.popularity_pickup_time_10m,
    "rollup-10m-60m": trip_counts.rollup_10m_60m_cascade,
    "rollup-10m-60m-nested": trip_counts.rollup_10m_60m_nested,
    "rollup-3m-20m": trip_counts.rollup_3m_20m_cascade,
    "rank-as-written-30m": trip_counts.rank_as_written_30m,
    "busiest-30m": trip_counts.busiest_location_30m,
    "busiest-per-day": trip_counts.busiest_location_per_day,
    "top3-per-hour": trip_counts.top3_locations_per_hour,
    "approx-distinct-per-hour": trip_counts.approx_distinct_locations_per_hour,
    "approx-top-per-day": trip_counts.approx_top_locations_per_day,
    # result topics
    "sums-60m": result_topics.rollup_60m_batch,
    "sums-20m": result_topics.rollup_20m_batch,
    "sums-60m-dedup": result_topics.rollup_dedup_redelivered,
    "totals": result_topics.location_totals,
    "totals-csv": result_topics.py_location_totals,
    "totals-dedup": result_topics.location_totals_dedup,
    # tables and SQL
    "sql-over-views": catalog.sql_over_views,
    "describe-tables": catalog.describe_trip_tables,
    "vehicle-balance": balance.hourly_vehicle_balance,
    "arrival-delays": delays.arrival_delay_report,
    "forecast": forecast.hourly_pickup_forecast,
    # quality
    "audit-sums": quality.audit_hourly_sums,
    "quarantine-summary": quality.quarantine_summary,
    "redelivery-report": quality.redelivery_report,
    # streaming replays of the recorded topics
    "stream-counts-3m": streaming.py_popularity_3m,
    "stream-counts-10m": streaming.stream_popularity_10m,
    "stream-counts-10m-strict": sql_stages.sql_popularity_10m,
    "stream-sums-20m": streaming.py_rollup_20m,
    "stream-sums-60m": streaming.sql_rollup_60m,
    "stream-sums-60m-dedup": streaming.stream_rollup_dedup_60m,
    "stream-busiest-30m": streaming.stream_busiest_location_30m,
    "stream-totals": streaming.stream_location_totals,
    "stream-totals-upsert": streaming.location_totals_upsert,
    "stream-top-view": streaming.sql_top_location_view,
    "stream-rolling-csv": streaming.rolling_csv_sink_counts,
    "stream-processing-time": streaming.processing_time_popularity,
    "stream-idle-close": streaming.idle_window_close_live,
    "stream-corrected-sums": corrections.live_sums_with_corrections,
    "archive": archive.archive_topics,
    "archive-recount": backfill.hourly_sums_from_archive,
    "stream-late-drop": streaming.late_trip_drop_stream,
    "python-preset": streaming.run_py_preset,
    "sql-preset": sql_stages.run_sql_preset,
}
