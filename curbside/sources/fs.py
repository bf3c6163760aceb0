"""Small file-system helpers over Hadoop's FileSystem API.

They run on the driver and touch only metadata (existence, listings, marker
files), so they work for any store Spark can reach: local disk, HDFS, S3.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if missing)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a folder."""
    fs, p = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def delete_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


_GLOB_SPECIAL = re.compile(r"([\\{}\[\]*?])")


def exact_glob(path: str) -> str:
    """A glob that matches exactly one file path.

    A streaming file source reads folders or globs, not single files; wrapping
    the last character in a character class turns a file path into a glob
    matching only that file.
    """
    escaped = _GLOB_SPECIAL.sub(r"\\\1", path)
    return escaped[:-1] + "[" + escaped[-1] + "]"
