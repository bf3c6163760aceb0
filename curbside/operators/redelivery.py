"""Dropping re-sent copies of messages.

A message whose topic, partition and value bytes equal those of a message at
a lower offset is a re-send.  Grouping on those columns keeps the first copy
(lowest offset) with its own timestamp.  Equal messages in different
partitions stay distinct.  Map-side partial aggregation folds copies that
meet in one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copies(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, value): the copy at the lowest offset.

    ``min`` and ``min_by`` keep fixed-width buffers, so this stays a hash
    aggregation with map-side combining: a value re-sent a billion times
    leaves one partial row per task.
    """
    return (records.groupBy("topic", "partition", "value")
            .agg(F.min("offset").alias("offset"),
                 F.min_by("timestamp", "offset").alias("timestamp"))
            .select("topic", "partition", "offset", "timestamp", "value"))
