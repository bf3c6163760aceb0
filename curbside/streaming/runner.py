"""Running streaming stages over bounded input until every window is out.

``run_to_end`` starts nothing itself: it drives already started queries in
pipeline order.  A stage's input is complete once the stages before it are
done.  The runner first lets the stage read all of it, in as many
micro-batches as that takes, and only then signals the end of input: the
signal makes every later record late.  It drains the stage until its last
windows are out, then moves on to the next stage, which reads the previous
one's output.

``keep_running`` serves live stages, which never end: whenever their topics
fall silent it closes the windows that no further record would close.

Every stage keeps its progress in its own checkpoint, so a stopped run
resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbside.streaming.control import Clock, Clocks

FINAL_WATERMARK = "2900-01-01"


@dataclass
class Stage:
    query: StreamingQuery
    clock: Clock | Clocks | None = None


def drain(query: StreamingQuery) -> None:
    query.processAllAvailable()
    if query.exception() is not None:
        raise query.exception()


def _final_watermark(progress: dict) -> bool:
    # The end-of-input marker is in year 3000; its watermark is still far
    # beyond any record time after subtracting the allowed lateness.
    return progress.get("eventTime", {}).get("watermark", "") >= FINAL_WATERMARK


def close_windows(spark: SparkSession, stage: Stage, settle: int = 1,
                  max_signals: int = 4) -> None:
    """Read all available input, then signal its end until the windows are out.

    A window is evicted by the first batch that runs with a watermark past
    its end.  Spark usually runs such a batch on its own right after the
    marker's batch; a further marker forces one when it does not.  Chained
    stateful stages need ``settle`` batches with the final watermark.
    """
    drain(stage.query)
    if stage.clock is None:
        return
    recent = stage.query.recentProgress[-settle:]
    if len(recent) == settle and all(_final_watermark(p) for p in recent):
        return
    for _ in range(max_signals):
        stage.clock.advance(spark)
        drain(stage.query)
        recent = stage.query.recentProgress[-settle:]
        if len(recent) == settle and all(_final_watermark(p) for p in recent):
            return
    raise RuntimeError("the end-of-input marker did not move the watermark")


def run_to_end(spark: SparkSession, stages: list[Stage], settle: int = 1) -> None:
    """Drive started stages over complete input until each has emitted everything.

    The first stage's input must already be complete; each later stage's
    input is complete once the stages before it are done.
    """
    try:
        for stage in stages:
            close_windows(spark, stage, settle)
    finally:
        for stage in stages:
            if stage.query.isActive:
                stage.query.stop()


def _watermark(query: StreamingQuery) -> dt.datetime:
    text = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark")
    return dt.datetime.fromisoformat(text or "1970-01-01T00:00:00Z")


def _has_open_windows(query: StreamingQuery) -> bool:
    progress = query.lastProgress
    # A restarted query reports its state only after its first batch.
    return progress is None or any(s["numRowsTotal"] for s in progress["stateOperators"])


def close_idle_windows(spark: SparkSession, stages: list[Stage]) -> None:
    """Close the windows of live stages whose end has passed though no record says so.

    Waits until the stages, given in pipeline order, have read what there is.
    The first stage's clock then moves to the time at which the wait began.
    Each later clock moves to the watermark of the stage before: that one has
    published every window up to there.  No clock moves while no stage behind
    it has an open window.
    """
    reached = dt.datetime.now(dt.timezone.utc)
    for stage in stages:
        drain(stage.query)
    windowed = [s for s in stages if s.clock]
    for i, stage in enumerate(windowed):
        drain(stage.query)
        if not any(_has_open_windows(s.query) for s in windowed[i:]):
            break
        stage.clock.advance(spark, reached)
        drain(stage.query)
        reached = _watermark(stage.query)
    for stage in stages:
        drain(stage.query)


def keep_running(spark: SparkSession, stages: list[Stage], check_every_s: float = 60.0) -> None:
    """Serve live stages until one stops, then stop the others; a failure raises its error."""
    try:
        while all(s.query.isActive for s in stages):
            close_idle_windows(spark, stages)
            stages[0].query.awaitTermination(check_every_s)
        for stage in stages:
            if stage.query.exception() is not None:
                raise stage.query.exception()
    finally:
        for stage in stages:
            stage.query.stop()
