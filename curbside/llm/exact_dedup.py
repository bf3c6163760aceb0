"""Exact duplicates by an extendible-hash index.

Texts count as equal when they are identical without ASCII white space.  Every
text is placed by a 64-bit hash.  The directory of the index starts with one
bucket; as long as a bucket is overfull, the directory doubles, one more
leading bit of the hash tells its texts apart, and the overfull buckets split.

Buckets are ranges of the hash, and each task owns a run of them.  Rows go to the
owner of their text's bucket.  There, texts with the same hash form a chain, and
their bytes are compared, so a hash collision never joins different texts.  The
index has one entry for each different text, in the shared folder, and documents
look up the entry of their text in its bucket.

A text that makes up more than a thousandth of all rows is shared out among
several owners, whose entries are then added up by hash and SHA-256.

Only DataFrame functions run on the executors.  NULL counts as an empty text,
and empty texts are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import saved, text_of

ENTRIES_PER_BUCKET = 100_000
# The directory has at most 2**16 ranges, which bounds what the driver holds.
DIRECTORY_BITS = 16
# Texts in more than one of so many rows are shared out, in parts of that size.
HOT_PARTS = 1_000


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def grown_directory(entries_per_prefix: dict[int, int], per_bucket: int,
                    bits: int = DIRECTORY_BITS) -> list[tuple[int, int]]:
    """Buckets ``(first prefix, depth)`` in order, covering all prefixes of ``bits`` bits.

    A bucket of depth d holds the hashes that share their first d bits.
    """
    full = {(0, 0): sum(entries_per_prefix.values())}
    done: list[tuple[int, int]] = []
    for depth in range(bits + 1):
        overfull = {b for b, n in full.items() if n > per_bucket and depth < bits}
        done += [b for b in full if b not in overfull]
        width = 1 << (bits - depth - 1) if depth < bits else 0
        full = {(first + side * width, depth + 1): 0 for first, _ in overfull for side in (0, 1)}
        for prefix, n in entries_per_prefix.items() if full else ():
            bucket = (prefix // width * width, depth + 1)
            if bucket in full:
                full[bucket] += n
    return sorted(done)


def placed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Texts without white space, with their hash and the directory's range that it lies in."""
    text = text_of(text_column)
    return docs.select(F.col(id_column).alias("doc_id"), F.char_length(text).alias("n_chars"),
                       without_white_space(text).alias("bytes")).withColumn(
        "place", F.xxhash64("bytes")).withColumn(
        "prefix", F.shiftrightunsigned("place", 64 - DIRECTORY_BITS).cast("int"))


def directory_of(places: DataFrame, per_bucket: int) -> DataFrame:
    """The bucket of each range of hashes: ``bucket, prefix``, at most 2**16 rows."""
    prefix = F.shiftrightunsigned("place", 64 - DIRECTORY_BITS).cast("int").alias("prefix")
    sizes = {r["prefix"]: r["count"] for r in places.groupBy(prefix).count().collect()}
    buckets = grown_directory(sizes, per_bucket)
    ends = [first for first, _ in buckets[1:]] + [1 << DIRECTORY_BITS]
    return places.sparkSession.createDataFrame(
        [(n, first, end - 1) for n, ((first, _), end) in enumerate(zip(buckets, ends, strict=True))],
        "bucket int, first int, last int").select(
            "bucket", F.explode(F.sequence("first", "last")).alias("prefix"))


def text_index(placed: DataFrame, per_bucket: int = ENTRIES_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """One entry for each different text, and the directory of their buckets.

    An entry has ``bucket, place, text_sha256, keep_id, group_size``; ``place`` is the hash.
    Of equal texts the longest original stays, then the smallest id.
    """
    places = saved(placed.groupBy("place").agg(F.count(F.lit(1)).alias("rows")))
    directory = directory_of(places, per_bucket)
    part_rows = (places.agg(F.sum("rows")).first()[0] or 0) // HOT_PARTS + 1
    # Fewer than HOT_PARTS hashes can have more rows than that.
    hot = places.where(F.col("rows") > part_rows).select(
        "place", F.ceil(F.col("rows") / part_rows).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0))
    owned = (placed.join(F.broadcast(directory), "prefix").join(F.broadcast(hot), "place", "left")
             .select("bucket", "place", part.alias("part"), "bytes", "doc_id", "n_chars")
             .repartitionByRange("bucket", "place", "part"))
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id")).alias("best")
    chains = owned.groupBy("bucket", "place", "part", "bytes").agg(
        F.count(F.lit(1)).alias("group_size"), best)
    entries = chains.select("bucket", "place", F.sha2("bytes", 256).alias("text_sha256"), "best", "group_size")
    return saved(entries.groupBy("bucket", "place", "text_sha256").agg(
        F.min("best")["doc_id"].alias("keep_id"), F.sum("group_size").alias("group_size"))), directory


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     per_bucket: int = ENTRIES_PER_BUCKET) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows that repeat an id with the same text count as copies of each other and
    are all marked as kept if that id stays.
    """
    placed = placed_texts(docs, id_column, text_column)
    index, directory = text_index(placed, per_bucket)
    looked_up = placed.select("doc_id", "place", "prefix", F.sha2("bytes", 256).alias("text_sha256")).join(
        F.broadcast(directory), "prefix")
    return looked_up.join(index, ["bucket", "place", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
