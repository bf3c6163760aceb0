"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.runtime import new_run_dir, work_root


# Results of a per-word function that a Python process remembers at most.
REMEMBERED = 400_000


class Remembered(dict):
    """Results of a function by argument; starts afresh when it holds too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, argument):
        if len(self) >= REMEMBERED:
            self.clear()
        result = self[argument] = self.function(argument)
        return result


def text_of(column: str) -> Column:
    """The text of a column; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fresh_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, or the first variant of it that no column has (names ignore case)."""
    lower = {c.lower() for c in taken}
    name = wanted
    while name.lower() in lower:
        name = f"_{name}"
    return name


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the cluster's shared checkpoint folder.

    What follows reads the written rows, so a lost executor costs one re-read
    instead of the whole computation.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows written once as a Parquet table in the shared checkpoint folder.

    Unlike ``saved`` rows, they can be read a column at a time.
    """
    folder = new_run_dir(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def words_table(kept: str) -> bytes:
    """For ``bytes.translate``: A-Z in lower case, and a space for every ASCII character not ``kept``.

    Other characters, all of whose UTF-8 bytes lie beyond ASCII, stay.
    """
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in kept.encode():
        table[c] = c
    table[ord("A"):ord("Z") + 1] = bytes(range(ord("a"), ord("z") + 1))
    return bytes(table)


def in_learning_part(id_column: str, parts: int, held_out: int) -> Column:
    """False for the rows held out: those whose id, as text, has that CRC-32 remainder."""
    return F.crc32(F.col(id_column).cast("string")) % parts != held_out


def sample_rows(df: DataFrame, id_column: str, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of the id: the same ones on every run."""
    return df.orderBy(F.xxhash64(id_column), id_column).limit(most)
