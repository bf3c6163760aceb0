"""Passages of benchmark items inside documents, by Wu-Manber search.

Every item is cut into windows of consecutive words, and all windows of one
length are searched at once.  The search looks at the two words that end the
place where a window could lie.  A shift table tells how far the next window
that has these words can be, so most places are never looked at.  Where a
window may end, the bucket of its last two words gives the candidates, which
are compared with the text word by word.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
lower case.  An item with fewer words than a window is one window; one without
words never occurs.  NULL and empty texts have no words.  Rows and items may
repeat; an item counts by its id, and one without an id marks words but is not
listed.

Tasks get the items' texts.  If these exceed ``ITEM_BYTES``, the documents are
searched for one part of the items after another, and every part is that small.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbside.llm.common import stored, text_of, words_table

WINDOW_WORDS = 10
ITEM_BYTES = 4 << 20
WORDS = words_table(string.ascii_lowercase + string.digits)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


class WindowSearch:
    """Shift table and buckets for windows of ``size`` words, given with their items."""

    def __init__(self, size: int, windows: dict[tuple[bytes, ...], set]):
        self.size, self.block = size, min(2, size)
        self.farthest = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]] = {}
        for window, items in windows.items():
            for end in range(self.block, size + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.farthest), size - end)
            self.buckets.setdefault(window[-self.block:], {})[window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Where each occurring window starts, and the items that have it."""
        end, size, block = self.size, self.size, self.block
        shift, farthest = self.shift.get, self.farthest
        while end <= len(words):
            suffix = tuple(words[end - block:end])
            step = shift(suffix, farthest)
            if not step:
                items = self.buckets[suffix].get(tuple(words[end - size:end]))
                if items is not None:
                    yield end - size, items
                step = 1
            end += step


def searches(items: list[tuple], window_words: int) -> list[WindowSearch]:
    """One search for each length of window among ``(id, text)`` items."""
    by_size: dict[int, dict[tuple[bytes, ...], set]] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window_words, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            of_size = by_size.setdefault(size, {})
            of_size.setdefault(tuple(words[start:start + size]), set()).add(item)
    return [WindowSearch(size, windows) for size, windows in by_size.items()]


def marked_runs(marks: bytearray) -> list[dict[str, int]]:
    """Runs of marked words."""
    runs, end = [], 0
    while (start := marks.find(1, end)) >= 0:
        end = marks.find(0, start)
        end = len(marks) if end < 0 else end
        runs.append({"start": start, "length": end - start})
    return runs


def item_parts(items: DataFrame, most_bytes: int) -> Iterator[list[Row]]:
    """All items in parts of at most ``most_bytes`` of text each, or of a single text."""
    size, parts = F.octet_length("text"), 1
    while True:
        part = F.pmod(F.xxhash64("text"), F.lit(parts))
        sizes = items.groupBy(part.alias("part")).agg(F.sum(size).alias("bytes"),
                                                      F.count_distinct("text").alias("texts"))
        if not sizes.where((F.col("bytes") > most_bytes) & (F.col("texts") > 1)).limit(1).count():
            break
        parts *= 2
    for n in range(parts):
        yield items.where(part == n).collect()


def benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text", window_words: int = WINDOW_WORDS,
                       item_bytes: int = ITEM_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, passages, items``.

    ``passages`` are the runs of words that lie inside a window of any item, as
    ``start`` and ``length`` in words; ``items`` are the ids of the items whose
    windows occur.
    """
    items = items.select(F.col(item_column).alias("item"),
                         text_of(item_text_column).cast("binary").alias("text")).distinct()
    item_type = items.schema["item"].dataType.simpleString()
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start: long, length: long>>").alias("passages"),
        F.array().cast(f"array<{item_type}>").alias("items"),
        text_of(text_column).cast("binary").alias("text"))
    for n, part in enumerate(item_parts(items, item_bytes)):
        rows = _searched(stored(rows) if n else rows, [tuple(r) for r in part], window_words)
    return rows.drop("text")


def _searched(rows: DataFrame, items: list[tuple], window_words: int) -> DataFrame:
    """``rows`` with the passages and ids of these items added."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = searches([(item, bytes(text)) for item, text in items], window_words)
        for batch in batches:
            counts, passages, found = [], [], []
            for text, known, of_items in zip(batch["text"], batch["passages"], batch["items"], strict=True):
                words = words_of(text.as_py())
                marks, of_items = bytearray(len(words)), set(of_items.as_py())
                for run in known.as_py():
                    marks[run["start"]:run["start"] + run["length"]] = b"\1" * run["length"]
                for table in tables:
                    for start, having in table.find(words):
                        marks[start:start + table.size] = b"\1" * table.size
                        of_items |= having
                counts.append(len(words))
                passages.append(marked_runs(marks))
                found.append(sorted(of_items - {None}))
            kinds = batch.schema
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()),
                 pa.array(passages, kinds.field("passages").type),
                 pa.array(found, kinds.field("items").type), batch["text"]], kinds.names)

    return rows.mapInArrow(search, rows.schema)
