"""Filtering on computed columns without computing them twice.

``df.select(expr.alias("x")).where(col("x") ...)`` lets Catalyst push the
filter below the projection, substituting ``expr`` into it, so the
expression runs once in the filter and again in the projection.  For costly
expressions (JSON parsing, regular expressions, casts) ``keep_rows``
computes every column once in a projection and drops rows through a
generator, which filters cannot be pushed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, columns: dict[str, Column], condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, with ``columns`` each computed once.

    ``condition`` may refer to the new columns by name.
    """
    staged = df.select(*[c.alias(n) for n, c in columns.items()])
    packed = F.array(F.struct(*[F.col(n) for n in columns]))
    kept = staged.select(F.explode(F.when(condition, packed)).alias("_row"))
    return kept.select(*[F.col("_row").getField(n).alias(n) for n in columns])
