"""Fingerprints of documents from their most improbable passages.

Every window of 16 bytes has an entropy.  How common each level of entropy is
in the corpus tells how characteristic a window is: the rarer, the better it
ranks.  Of the windows around each place the best ranked stand for it; those
chosen often enough are hashed into Bloom filters, one after another as each
fills up.  The filters in order are the fingerprint, so texts that share
passages share bits.

Likeness compares the filters of the shorter fingerprint with the best match
among the other's, less what chance would share.  Equal texts have equal
fingerprints.  NULL and empty texts have the empty one, which is like itself
and nothing else; texts shorter than a window count as one window, and all windows of
other short texts stand for them.

``compared_with_next`` fingerprints every document beside its neighbour by id.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from curbside.llm.common import text_of

WINDOW = 16
LEVELS = 256
# A window stands for a place if it is the best of so many, for at least so many places.
AROUND, LEAST_PLACES = 32, 8
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160
PLACE_BITS = 20
BYTES_AT_ONCE = 1 << PLACE_BITS
# Short texts are laid end to end up to about this size and worked on together.
BYTES_TOGETHER = 1 << 16
# A byte that occurs n times in a window takes n log n from its entropy, in fixed point.
TAKES = np.round(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * 1000)
STEPS = np.diff(TAKES).astype(np.int32)
MOST = int(TAKES[-1])
LEVEL_OF = ((MOST - np.arange(MOST + 1)) * (LEVELS - 1) // MOST).astype(np.uint8)


def entropy_levels(text: np.ndarray) -> np.ndarray:
    """Level of entropy of each window of a text of at least one window."""
    n = len(text)
    earlier, later = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for gap in range(1, WINDOW):
        same = (text[gap:] == text[:-gap]).view(np.uint8)
        earlier[gap:] += same  # equal bytes in the window that ends here
        later[:-gap] += same  # equal bytes in the window that begins here
    # The first window is filled byte by byte; each later one gains a byte and loses one.
    gained = STEPS[earlier]
    gained[WINDOW:] -= STEPS[later[:n - WINDOW]] if n > WINDOW else 0
    taken = np.cumsum(gained, dtype=np.int32)[WINDOW - 1:]
    return LEVEL_OF[taken]


def pieces(text: bytes) -> list[np.ndarray]:
    """The text in parts of bounded size that overlap by all but one byte of a window."""
    data = np.frombuffer(text.ljust(WINDOW, b"\0"), np.uint8)
    return [data[k:k + BYTES_AT_ONCE + WINDOW - 1]
            for k in range(0, len(data) - WINDOW + 1, BYTES_AT_ONCE)]


def levels_of(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Entropy levels of each part."""
    start, size = 0, 0
    for n, part in enumerate(parts, 1):
        size += len(part)
        if size >= BYTES_TOGETHER or n == len(parts):
            levels, at = entropy_levels(np.concatenate(parts[start:n])), 0
            for own in parts[start:n]:
                yield levels[at:at + len(own) - WINDOW + 1]
                at += len(own)
            start, size = n, 0


def level_ranks(docs: DataFrame, text_column: str = "text") -> list[int]:
    """Rank of each entropy level, rarest first, counted over all windows of all documents."""
    @pandas_udf("array<long>")
    def counted(texts: pd.Series) -> pd.Series:
        counts = np.zeros(LEVELS, np.int64)
        for levels in levels_of([part for text in filter(None, texts) for part in pieces(text)]):
            counts += np.bincount(levels, minlength=LEVELS)
        # One histogram stands for the whole batch.
        return pd.Series([counts if n == 0 else None for n in range(len(texts))])

    per_level = (docs.select(counted(text_of(text_column).cast("binary")).alias("h"))
                 .where("h is not null").select(F.posexplode("h").alias("level", "n"))
                 .groupBy("level").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(LEVELS, np.int64)
    for row in per_level:
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return ranks.tolist()


def chosen_windows(ranks: np.ndarray) -> np.ndarray:
    """Windows that are the best ranked, leftmost first, around enough places; all of a short text's."""
    n = len(ranks)
    if n <= AROUND:
        return np.arange(n)
    best = (ranks << PLACE_BITS) + np.arange(n, dtype=np.int32)
    reach = 1
    while reach < AROUND:  # the least of 2, 4, 8, ... neighbours
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    places = np.bincount(best & (BYTES_AT_ONCE - 1), minlength=n)
    found = np.flatnonzero(places >= LEAST_PLACES)
    return found if len(found) else best[:1] & (BYTES_AT_ONCE - 1)  # a text of one repeated letter


def features(part: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """64-bit hashes of a part's chosen windows, in order."""
    words = np.lib.stride_tricks.sliding_window_view(part, WINDOW)[chosen_windows(ranks)].view("<u8")
    mixed = np.zeros(len(words), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def fingerprints_of(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    """The Bloom filters of each text's chosen windows, as base64 text."""
    split = [pieces(t) if t else [] for t in texts]
    levels = levels_of([part for parts in split for part in parts])
    return [bloom_filters([features(part, ranks[next(levels)]) for part in parts]) if parts else ""
            for parts in split]


def bloom_filters(hashes: list[np.ndarray]) -> str:
    mixed = np.concatenate(hashes)
    filters = np.zeros((-(-len(mixed) // FILTER_FEATURES), FILTER_BITS), bool)
    of = np.arange(len(mixed)) // FILTER_FEATURES
    for k in range(FEATURE_BITS):
        filters[of, (mixed >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return base64.b64encode(np.packbits(filters)).decode()


def likeness(one: str, other: str) -> float:
    """From 0, no more shared bits than by chance, to 1."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = sorted((np.frombuffer(base64.b64decode(x), "<u8").reshape(-1, FILTER_BITS // 64)
                   for x in (one, other)), key=len)
    of_a, of_b = np.bitwise_count(a).sum(1, dtype=int), np.bitwise_count(b).sum(1, dtype=int)
    total = 0.0
    for own, size in zip(a, of_a, strict=True):
        shared = np.bitwise_count(own & b).sum(1, dtype=int)
        chance = size * of_b / FILTER_BITS
        most = np.minimum(size, of_b)
        total += size * max(0.0, float(((shared - chance) / np.maximum(most - chance, 1)).max()))
    return min(1.0, total / of_a.sum())


def fingerprints(text: str, ranks: list[int]) -> Column:
    """Fingerprint of a text column by the corpus's level ranks."""
    @pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        known = np.array(ranks, np.int32)
        return pd.Series(fingerprints_of(texts.tolist(), known), dtype=object)

    return of(text_of(text).cast("binary"))


def likenesses(one: Column, other: Column) -> Column:
    """Likeness of two fingerprint columns; NULL if either is."""
    @pandas_udf("double")
    def of(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else likeness(a, b)
                          for a, b in zip(one, other, strict=True)], dtype="float64")

    return of(one, other)


def range_of(id_column: str, starts: list[int]) -> Column:
    """Number of the id range that a row belongs to."""
    @pandas_udf("int")
    def of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(starts, ids, "right") - 1, 0).astype("int32"))

    return of(F.col(id_column))


def followed_by_next(docs: DataFrame) -> DataFrame:
    """``part, borrowed, doc_id, text``: within a part, sorted, each row precedes the next by id.

    Ids are cut into ranges, a few for each shuffle partition.  Each range ends
    with a borrowed copy of the first row of the one after it (the last with the
    first row of all), so rows move once and no task sorts them all.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = sorted(r[0] for r in (
        docs.select("doc_id").repartitionByRange(4 * partitions, "doc_id")
        .groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first")).select("first").collect()))
    own = docs.select(range_of("doc_id", starts).alias("part"), F.lit(False).alias("borrowed"),
                      "doc_id", "text")
    borrowed = docs.where(F.col("doc_id").isin(starts)).select(
        F.pmod(range_of("doc_id", starts) - 1, F.lit(max(1, len(starts)))).alias("part"),
        F.lit(True).alias("borrowed"), "doc_id", "text")
    return (own.unionByName(borrowed).repartition(partitions, "part")
            .sortWithinPartitions("part", "borrowed", "doc_id"))


def compared_with_next(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Fingerprint of every text, of its edited version, and how alike it is to that and to the next text.

    ``docs`` has a ``doc_id`` (a number that no other row has) and a ``text``.  The
    next document is the one with the next higher id; after the last comes the first.
    ``edit`` makes the edited version from a text and the next one.
    """
    rows = docs.select("doc_id", text_of("text").alias("text"))
    ranks = np.array(level_ranks(rows), np.int32)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = pd.DataFrame()
        for rows in batches:
            rows["fingerprint"] = fingerprints_of([t.encode() for t in rows["text"]], ranks)
            rows = pd.concat([last, rows], ignore_index=True)
            last, following = rows.iloc[-1:], rows.iloc[1:].reset_index(drop=True)
            rows = rows.iloc[:-1]
            own = ~rows["borrowed"].to_numpy(bool)
            rows, following = rows[own], following[own]
            edited = [edit(a, b) for a, b in zip(rows["text"], following["text"], strict=True)]
            prints = fingerprints_of([t.encode() for t in edited], ranks)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "n_chars": rows["text"].str.len().astype("int64"),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": rows["fingerprint"], "edited_fingerprint": prints,
                "near_edited": list(map(likeness, rows["fingerprint"], prints)),
                "near_next": list(map(likeness, rows["fingerprint"], following["fingerprint"]))})

    return followed_by_next(rows).mapInPandas(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")
