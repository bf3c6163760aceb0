"""Relational database tables through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str,
                  properties: dict[str, str] | None = None, writers: int = 4) -> None:
    """Replace the contents of ``table``; ``writers`` caps concurrent connections.

    The table is truncated rather than dropped, so its definition and grants
    stay as the database owner made them.
    """
    (df.coalesce(writers).write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=dict(properties or {})))


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a table; with a numeric ``partition_column`` and bounds, in parallel.

    Spark splits ``[lower, upper)`` of the column into ``partitions`` ranges,
    one query and one task each; rows outside the bounds still land in the
    first or last range.
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
