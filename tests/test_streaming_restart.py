"""Streaming stages stopped part way and restarted from their checkpoints."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from curbside.operators import decoding, popularity
from curbside.schemas import TRIP_TOPICS
from curbside.sources.topics import FileTopics
from curbside.streaming import jobs
from curbside.streaming.runner import close_windows, drain
from curbside.streaming.sinks import KEPT_VERSIONS, CsvSnapshots, VersionedTotals
from tests.conftest import rows_of


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write a record table as ``parts`` files in the order records reached the topics.

    Offsets count per topic partition, so the order across partitions is the
    append time: the latest record time seen so far in the record's partition.
    """
    df = pq.read_table(src).to_pandas().sort_values(["topic", "partition", "offset"])
    df["_appended"] = df.groupby(["topic", "partition"])["timestamp"].cummax()
    df = df.sort_values(["_appended", "topic", "offset"]).drop(columns="_appended")
    step = (len(df) + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(df.iloc[i * step:(i + 1) * step],
                                            preserve_index=False), p)
        paths.append(p)
    return paths


def test_count_stage_resumes_without_loss_or_doubles(spark, small_dir, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    feed = tmp_path / "feed"
    feed.mkdir()
    files = _split(f"{small_dir}/trip_messages.parquet", str(staged), 4)
    run = jobs.Run(spark, "resume-test", folder=str(tmp_path / "run"))
    store = FileTopics({t: str(feed) for t in TRIP_TOPICS}, root=run.path("topics"))

    for f in files[:2]:
        (feed / f.rsplit("/", 1)[1]).write_bytes(open(f, "rb").read())
    first = jobs.start_count_stage(spark, store, run, "3 minutes")
    drain(first.query)
    first.query.stop()

    for f in files[2:]:
        (feed / f.rsplit("/", 1)[1]).write_bytes(open(f, "rb").read())
    second = jobs.start_count_stage(spark, store, run, "3 minutes")
    try:
        close_windows(spark, second)
    finally:
        second.query.stop()

    got = rows_of(jobs.read_counts_topic(spark, store))
    trips = decoding.trip_arrivals(spark.read.parquet(f"{small_dir}/trip_messages.parquet"))
    expected = rows_of(popularity.window_counts(trips, "arrival_ts", "3 minutes"))
    assert got == expected


def test_upsert_skips_a_batch_already_merged(spark, tmp_path):
    table = VersionedTotals(str(tmp_path / "totals"))
    batch = spark.createDataFrame([(1, 5), (None, 2), (3, None)],
                                  "pickup_location_id int, pickup_count bigint")
    table.merge(batch, 0)
    table.merge(batch, 0)  # replayed after a restart: no double count
    table.merge(spark.createDataFrame([(1, 1), (4, None)], "pickup_location_id int, "
                                      "pickup_count bigint"), 1)
    got = {r[0]: r[1] for r in table.current(spark).collect()}
    assert got == {1: 6, None: 2, 3: None, 4: None}


def test_replayed_batches_are_written_once(spark, tmp_path):
    table = VersionedTotals(str(tmp_path / "totals"))
    snaps = CsvSnapshots(str(tmp_path / "snaps"))
    schema = "pickup_location_id int, total_pickup_count bigint"
    first = spark.createDataFrame([(1, 5), (None, 1), (2, None)], schema)
    second = spark.createDataFrame([(1, 7), (None, 1)], schema)
    for df, batch in ((first, 0), (first, 0), (second, 1), (second, 1)):
        table.update(df, batch)   # each batch delivered twice, as after a restart
        snaps.write(df, batch)
    # Only location 1 changed in the second batch.
    assert {tuple(r) for r in table.current(spark).collect()} == {(1, 7, 1), (None, 1, 0), (2, None, 0)}
    assert {tuple(r) for r in snaps.latest(spark).collect()} == {(1, 7), (None, 1)}


def test_old_versions_are_retired(spark, tmp_path):
    table = VersionedTotals(str(tmp_path / "totals"))
    one = spark.createDataFrame([(1, 1)], "pickup_location_id int, pickup_count bigint")
    for batch in range(KEPT_VERSIONS + 3):
        table.merge(one, batch)
    assert len(list((tmp_path / "totals").iterdir())) == KEPT_VERSIONS
    assert table.current(spark).first()["total_pickup_count"] == KEPT_VERSIONS + 3


def test_streaming_session_leaves_the_caller_alone(spark):
    from curbside.runtime import streaming_session
    before = spark.conf.get("spark.sql.shuffle.partitions")
    child = streaming_session(spark, state_partitions=3)
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert child.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert child.sparkContext is spark.sparkContext
