"""Busiest locations per window.

Ordering rule everywhere: higher count first; ties go to the lower location
id; a NULL location ranks after every id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOCATION = "pickup_location_id"
# A count and a location packed into one number whose order is the ranking
# order: count * 2^33 + rank, where rank = 2^31 - id (1 .. 2^32, larger for a
# lower id) and 0 for NULL.  DECIMAL(38, 0) holds counts up to about 10^28.
_SHIFT = 2 ** 33
_ID_BASE = 2 ** 31


def rank_key(count: Column, location: Column) -> Column:
    rank = F.coalesce(F.lit(_ID_BASE) - location.cast("bigint"), F.lit(0))
    return count.cast("decimal(38,0)") * F.lit(_SHIFT) + rank


def unpack_rank_key(key: Column) -> tuple[Column, Column]:
    """(location, count) of a packed key."""
    rank = (key % F.lit(_SHIFT)).cast("bigint")
    location = F.when(rank == 0, F.lit(None)).otherwise(F.lit(_ID_BASE) - rank).cast("int")
    count = F.floor(key / F.lit(_SHIFT)).cast("bigint")
    return location, count


def busiest(counts: DataFrame, window_keys=("window_start", "window_end")) -> DataFrame:
    """The top location per window, as one hash aggregation.

    ``max`` of the packed (count, tie-break) key is an ordinary aggregate over
    one number, so it runs partially before the shuffle and nothing is sorted.
    """
    best = F.max(rank_key(F.col("pickup_count"), F.col(LOCATION))).alias("_best")
    location, count = unpack_rank_key(F.col("_best"))
    return (counts.groupBy(*window_keys).agg(best)
            .select(*window_keys, location.alias(LOCATION), count.alias("pickup_count")))


def top_k(counts: DataFrame, k: int, window_keys=("window_start", "window_end")) -> DataFrame:
    """The ``k`` busiest locations per window with their rank (1 = busiest).

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so at most ``k`` rows per window and task are exchanged.
    """
    order = Window.partitionBy(*window_keys).orderBy(
        F.col("pickup_count").desc(), F.col(LOCATION).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= F.lit(k))
            .select(*window_keys, F.col("rank").cast("int").alias("rank"), LOCATION,
                    "pickup_count"))


def rank_within(counts: DataFrame, partition_keys, keep: int = 1) -> DataFrame:
    """Number rows within ``partition_keys`` by count, descending; keep row ``keep``.

    With the location among the partition keys every group holds one row, so
    every count is kept.
    """
    order = Window.partitionBy(*partition_keys).orderBy(F.col("pickup_count").desc())
    return (counts.withColumn("_row", F.row_number().over(order))
            .where(F.col("_row") == F.lit(keep)).drop("_row"))
