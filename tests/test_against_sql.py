"""Every query with an expected-result SQL statement, against DuckDB on small data."""

from __future__ import annotations

import pytest

from curbside.plans import (balance, catalog, ingest, ingest_sql, quality, result_topics,
                            trip_counts)
from curbside.streaming import backfill, corrections, jobs
from tests.conftest import rows_of, sql_rows

CASES = [
    (trip_counts.popularity_10m, trip_counts.TRIP_COUNTS_PER_10_MINUTES_SQL),
    (trip_counts.popularity_1m, trip_counts.TRIP_COUNTS_PER_MINUTE_SQL),
    (trip_counts.popularity_3m, trip_counts.TRIP_COUNTS_PER_3_MINUTES_SQL),
    (trip_counts.fhv_popularity_1m, trip_counts.FHV_TRIP_COUNTS_PER_MINUTE_SQL),
    (trip_counts.feed_popularity_10m, trip_counts.FEED_TRIP_COUNTS_PER_10_MINUTES_SQL),
    (trip_counts.daily_location_popularity, trip_counts.TRIP_COUNTS_PER_DAY_SQL),
    (trip_counts.popularity_pickup_time_10m, trip_counts.PICKUP_TIME_COUNTS_PER_10_MINUTES_SQL),
    (trip_counts.rollup_10m_60m_cascade, trip_counts.ROLLUP_10_TO_60_MINUTES_AT_WINDOW_END_SQL),
    (trip_counts.rollup_10m_60m_nested, trip_counts.ROLLUP_10_TO_60_MINUTES_AT_WINDOW_START_SQL),
    (trip_counts.rollup_3m_20m_cascade, trip_counts.ROLLUP_3_TO_20_MINUTES_AT_WINDOW_END_SQL),
    (trip_counts.rank_as_written_30m, trip_counts.TRIP_COUNTS_PER_30_MINUTES_SQL),
    (trip_counts.busiest_location_30m, trip_counts.BUSIEST_LOCATION_PER_30_MINUTES_SQL),
    (trip_counts.top3_locations_per_hour, trip_counts.TOP_3_LOCATIONS_PER_HOUR_SQL),
    (trip_counts.decode_trips_lenient, trip_counts.DECODED_TRIPS_WITH_PICKUP_TIME_SQL),
    (catalog.sql_over_views, trip_counts.TRIP_COUNTS_PER_10_MINUTES_SQL),
    (result_topics.decode_window_counts, result_topics.DECODED_WINDOW_COUNTS_SQL),
    (result_topics.rollup_60m_batch, result_topics.COUNT_SUMS_PER_HOUR_SQL),
    (result_topics.rollup_20m_batch, result_topics.COUNT_SUMS_PER_20_MINUTES_SQL),
    (result_topics.rollup_dedup_redelivered, result_topics.COUNT_SUMS_PER_HOUR_FIRST_COPIES_SQL),
    (result_topics.py_location_totals, result_topics.TOTALS_PER_LOCATION_SQL),
    (result_topics.location_totals_dedup, result_topics.TOTALS_PER_LOCATION_FIRST_COPIES_SQL),
    (ingest.clean_fhv_trips_lenient, ingest_sql.LENIENT_FHV_TRIPS_SQL),
    (ingest.clean_green_trips_lenient, ingest_sql.LENIENT_GREEN_TRIPS_SQL),
    (ingest.publish_fhv_trips, ingest_sql.PUBLISHED_FHV_TRIPS_SQL),
    (ingest.publish_green_trips, ingest_sql.PUBLISHED_GREEN_TRIPS_SQL),
    (ingest.publish_trip_feeds, ingest_sql.PUBLISHED_TRIP_FEEDS_SQL),
    (ingest.csv_reject_report, ingest_sql.CSV_REJECTS_SQL),
    (trip_counts.decode_fhv_messages_full, ingest_sql.DECODED_FHV_MESSAGES_SQL),
    (trip_counts.decode_green_messages_full, ingest_sql.DECODED_GREEN_MESSAGES_SQL),
    (trip_counts.strict_decode_rejects, ingest_sql.STRICT_REJECTS_SQL),
    (quality.quarantine_summary, quality.QUARANTINE_SUMMARY_SQL),
    (quality.audit_hourly_sums, quality.HOURLY_SUM_DIFFERENCES_SQL),
    (quality.redelivery_report, quality.REDELIVERY_REPORT_SQL),
    (balance.hourly_vehicle_balance, balance.HOURLY_BALANCE_SQL),
    (trip_counts.busiest_location_per_day, trip_counts.BUSIEST_LOCATION_PER_DAY_AND_FEED_SQL),
]

STREAM_CASES = [
    (jobs.py_popularity_3m, trip_counts.TRIP_COUNTS_PER_3_MINUTES_SQL),
    (jobs.sql_rollup_60m, result_topics.COUNT_SUMS_PER_HOUR_SQL),
    (jobs.stream_rollup_dedup_60m, result_topics.COUNT_SUMS_PER_HOUR_FIRST_COPIES_SQL),
    (jobs.py_rollup_20m, result_topics.COUNT_SUMS_PER_20_MINUTES_SQL),
    (jobs.stream_location_totals, result_topics.TOTALS_PER_LOCATION_SQL),
    (jobs.location_totals_upsert, result_topics.TOTALS_PER_LOCATION_SQL),
    (jobs.sql_top_location_view, result_topics.DECODED_WINDOW_SUMS_SQL),
    (corrections.live_sums_with_corrections, corrections.CORRECTED_SUMS_PER_HOUR_SQL),
    (backfill.hourly_sums_from_archive, trip_counts.ROLLUP_10_TO_60_MINUTES_AT_WINDOW_END_SQL),
    (jobs.rolling_csv_sink_counts, trip_counts.TRIP_COUNTS_PER_10_MINUTES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_batch_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert rows_of(query(spark, data_dir)) == sql_rows(data_dir, sql)


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_query_matches_sql(spark, odd_dir, query, sql):
    assert rows_of(query(spark, odd_dir)) == sql_rows(odd_dir, sql)
