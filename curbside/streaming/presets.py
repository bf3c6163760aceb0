"""The pipeline's two configurations, as data.

Both run the same stages over the trip topics: counts per arrival window and
location to ``popular-pickup-location``, sums of those counts per longer
window of their arrival to ``top-pickup-location``, then a last step.  One is
made of DataFrame stages, the other of SQL text over declared tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from curbside.sources.topics import TopicStore
from curbside.streaming import jobs, sql_stages
from curbside.streaming.runner import Stage, keep_running
from curbside.streaming.sinks import CsvSnapshots
from curbside.streaming.stages import LIVE_LATENESS, REPLAY_LATENESS


@dataclass(frozen=True)
class Preset:
    name: str
    count_window: str        # stage 1 window size
    sum_window: str          # stage 2 window size
    sql: bool                # SQL stages over strictly decoded tables, ending in a live view;
    #                          else lenient stages, ending in totals per location as CSV


PYTHON_PRESET = Preset("py", "3 minutes", "20 minutes", sql=False)
SQL_PRESET = Preset("sql", "10 minutes", "60 minutes", sql=True)
PRESETS = {p.name: p for p in (PYTHON_PRESET, SQL_PRESET)}


def start_preset(spark: SparkSession, store: TopicStore, run: jobs.Run, preset: Preset,
                 bounded: bool = True, show: bool = True, drop_resent: bool = False,
                 lateness: str | None = None, quarantine: bool = True) -> list[Stage]:
    """Start every query of a preset at once; they run concurrently.

    Drive a ``bounded`` run (a replay) with ``runner.run_to_end`` and a live
    one with ``runner.keep_running``.  ``drop_resent`` makes the second stage
    count a re-sent stage-1 result once, as needed when the topics live on
    Kafka, whose sink delivers at least once.

    ``lateness`` is how long a window waits for late records: by default to the
    end of the input in a replay and 1 minute live.  Later records are dropped,
    and each query's progress counts them.  A live run needs a ``run`` with a
    folder of its own choice, so that a restart finds its progress again.

    The SQL preset quarantines trip messages that strict decoding rejects; without
    ``quarantine`` the first one ends the run.
    """
    if not bounded and not run.resumable:
        raise ValueError("a live run needs a fixed folder: Run(spark, label, folder=...)")
    lateness = lateness or (REPLAY_LATENESS if bounded else LIVE_LATENESS)
    if preset.sql:
        return sql_stages.start_sql_stages(spark, store, run, preset.count_window, preset.sum_window,
                                           lateness, quarantine, drop_resent, show)
    return [jobs.start_count_stage(spark, store, run, preset.count_window, lateness=lateness),
            jobs.start_sum_stage(spark, store, run, preset.sum_window, drop_resent=drop_resent,
                                 lateness=lateness, by_window_end=True),
            jobs.start_totals_stage(spark, store, run, CsvSnapshots(run.path("totals-csv")))]


def serve(spark: SparkSession, store: TopicStore, preset: Preset, folder: str,
          lateness: str | None = None, quarantine: bool = True) -> None:
    """Run a preset over live topics until one of its queries stops.

    Results that an at-least-once sink has sent twice are counted once.
    """
    run = jobs.Run(spark, preset.name, folder=folder, state_on_disk=True)
    keep_running(spark, start_preset(run.session, store, run, preset, bounded=False,
                                     drop_resent=True, lateness=lateness, quarantine=quarantine))
