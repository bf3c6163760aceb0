"""Gzip CSV trip files: header row, comma delimiter, double quotes, all text.

Fields are read by an explicit all-text schema (nothing is inferred).  An
empty field reads as ``''`` and a field missing from the end of a short line
as NULL, so the raw text reaches the cleaning rules unchanged.

Spark's CSV parser gives NULL for both an unquoted empty field and a missing
one, but it flags short lines in a corrupt-record column.  A NULL field of a
complete line is therefore an empty field; on a flagged line the fields
present are counted (commas outside quotes) and only those beyond the count
stay NULL.  The count runs only on the rare flagged lines.

Gzip files cannot be split, so a large feed should arrive as many files:
each file is one task, and Spark reads them in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_record"
# A comma outside double quotes: a field separator.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _options() -> dict[str, str]:
    return {"header": "true", "sep": ",", "quote": '"', "escape": '"',
            "emptyValue": "", "mode": "PERMISSIVE", "multiLine": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "enforceSchema": "true", "columnNameOfCorruptRecord": _CORRUPT}


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])


def _restore_empty(df: DataFrame, schema: T.StructType, *more: Column) -> DataFrame:
    corrupt = F.col(_CORRUPT)
    fields = [F.col(f.name) for f in schema.fields]
    # A flagged line holds at least the fields the parser returned.  Making
    # the count depend on every field also keeps the scan parsing whole
    # lines: with CSV column pruning the parser does not flag short lines.
    parsed = F.size(F.array_compact(F.array(*fields)))
    present = F.when(corrupt.isNull(), F.lit(len(fields))).otherwise(
        F.greatest(F.size(F.split(corrupt, _SEPARATOR, -1)), parsed))
    cols = []
    for i, (f, c) in enumerate(zip(schema.fields, fields)):
        cols.append(F.when(c.isNull() & (present > F.lit(i)), F.lit("")).otherwise(c).alias(f.name))
    return df.select(*cols, *more)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             file_column: str | None = None) -> DataFrame:
    """All lines as text; ``file_column`` adds the name of each line's file."""
    raw = spark.read.schema(_with_corrupt(schema)).options(**_options()).csv(path)
    file = [F.col("_metadata.file_name").alias(file_column)] if file_column else []
    return _restore_empty(raw, schema, *file)


def read_csv_stream(spark: SparkSession, path: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in a folder, each read once (tracked by the checkpoint)."""
    reader = spark.readStream.schema(_with_corrupt(schema)).options(**_options())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _restore_empty(reader.csv(path), schema)
