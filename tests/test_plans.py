"""Physical plan checks: pruned scans, pushed filters, few exchanges, no Python."""

from __future__ import annotations

import pytest

from curbside.plans import ingest, result_topics, trip_counts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().treeString()


BATCH_QUERIES = [
    trip_counts.popularity_10m, trip_counts.feed_popularity_10m, trip_counts.busiest_location_30m,
    trip_counts.top3_locations_per_hour, trip_counts.rollup_10m_60m_cascade,
    trip_counts.approx_top_locations_per_day, trip_counts.decode_trips_lenient,
    ingest.clean_fhv_trips_lenient, ingest.csv_reject_report,
    result_topics.rollup_dedup_redelivered, result_topics.location_totals,
    result_topics.location_totals_dedup, trip_counts.approx_distinct_locations_per_hour,
    trip_counts.daily_location_popularity, trip_counts.popularity_pickup_time_10m,
    trip_counts.rank_as_written_30m, ingest.publish_fhv_trips,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_and_no_sort_aggregation(spark, small_dir, query):
    text = plan(query(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "SortAggregate"):
        assert marker not in text


def test_counts_shuffle_once_and_prune_the_scan(spark, small_dir):
    text = plan(trip_counts.popularity_10m(spark, small_dir))
    assert text.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<topic:string,timestamp:timestamp,value:binary>" in text
    assert "PushedFilters: [In(topic," in text
    # Partial aggregation runs before the exchange.
    assert "HashAggregate(keys=[" in text and "partial_count" in text


def test_two_stage_rollup_is_one_aggregation(spark, small_dir):
    text = plan(trip_counts.rollup_10m_60m_cascade(spark, small_dir))
    assert text.count("Exchange hashpartitioning") == 1


def test_busiest_needs_no_sort(spark, small_dir):
    text = plan(trip_counts.busiest_location_30m(spark, small_dir))
    assert "Window" not in text and "Sort " not in text and "SortAggregate" not in text


def test_top3_limits_before_the_shuffle(spark, small_dir):
    text = plan(trip_counts.top3_locations_per_hour(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_fhv_only_query_pushes_the_topic(spark, small_dir):
    text = plan(trip_counts.fhv_popularity_1m(spark, small_dir))
    assert "PushedFilters: [In(topic, [fhv-trips])" in text or \
        "EqualTo(topic,fhv-trips)" in text


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [trip_counts.popularity_10m, trip_counts.decode_trips_lenient,
                                   trip_counts.strict_decode_rejects,
                                   trip_counts.sql_popularity_10m_batch,
                                   trip_counts.decode_green_messages_full],
                         ids=lambda q: q.__name__)
def test_each_message_is_parsed_once(spark, small_dir, query):
    assert _optimized(query(spark, small_dir)).count("from_json(") == 1
