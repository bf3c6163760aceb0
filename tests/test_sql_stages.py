"""SQL stages over streaming tables: counts, sums, quarantine and restarts."""

from __future__ import annotations

import pytest

from curbside.plans import ingest_sql
from curbside.schemas import TRIP_TOPICS
from curbside.sources.topics import FileTopics
from curbside.streaming import jobs, sql_stages
from curbside.streaming.runner import drain, run_to_end
from tests.conftest import rows_of, sql_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_counts_and_sums_hold_every_accepted_message(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert rows_of(sql_stages.sql_popularity_10m(spark, data_dir)) == sql_rows(
        data_dir, sql_stages.ACCEPTED_TRIPS_PER_10_MINUTES_SQL)
    assert rows_of(sql_stages.run_sql_preset(spark, data_dir, show=False)) == sql_rows(
        data_dir, sql_stages.ACCEPTED_TRIPS_PER_HOUR_SQL)


def test_screening_writes_each_message_once_across_a_restart(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/trip_messages.parquet")
    inbox = str(tmp_path / "inbox")
    store = FileTopics(dict.fromkeys(TRIP_TOPICS, inbox), root=str(tmp_path / "topics"))
    run = jobs.Run(spark, "screening", folder=str(tmp_path / "run"))
    for half in (0, 1):
        messages.where(f"offset % 2 = {half}").write.mode("append").parquet(inbox)
        stage, screened = sql_stages.start_screening(run.session, store, run)
        drain(stage.query)
        stage.query.stop()
    rejects = sql_stages.quarantined(spark, run)
    as_listed = rejects.selectExpr("replace(topic, '-quarantine') AS topic", "partition", "offset",
                                   "reason")
    assert rows_of(as_listed) == sql_rows(small_dir, ingest_sql.STRICT_REJECTS_SQL)
    accepted = screened.read(spark, TRIP_TOPICS)
    with_text = messages.where("length(value) > 0").count()
    assert accepted.count() + rejects.count() == with_text
    assert accepted.exceptAll(messages).isEmpty()


def test_sums_follow_a_table_that_the_counts_are_still_filling(spark, small_dir, tmp_path):
    """The stages are stopped half way, and the sums still hold every trip once."""
    messages = spark.read.parquet(f"{small_dir}/trip_messages.parquet")
    inbox = str(tmp_path / "inbox")
    run = jobs.Run(spark, "sql", folder=str(tmp_path / "run"))
    for half in (0, 1):
        messages.where(f"offset % 2 = {half}").write.mode("append").parquet(inbox)
        store = FileTopics(dict.fromkeys(TRIP_TOPICS, inbox), root=run.path("topics"))
        started = sql_stages.start_sql_stages(run.session, store, run, "10 minutes", "60 minutes",
                                              show=False)
        if half == 0:
            for stage in started:
                drain(stage.query)
                stage.query.stop()
    run_to_end(spark, started)
    assert rows_of(jobs.read_sums_topic(spark, store)) == sql_rows(
        small_dir, sql_stages.ACCEPTED_TRIPS_PER_HOUR_SQL)
