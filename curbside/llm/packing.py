"""Packing documents into training sequences of fixed length, in order.

Each task reads its documents as one stream of tokens, with an end token after
each, and cuts it into sequences.  Where to cut is a shortest path: a sequence
costs its padding, and a cut costs nothing between documents, a little between
sentences and more elsewhere.  The cheapest way to reach a cut comes from the
cuts at most one sequence before it, whose least cost a monotone queue keeps at
hand, so the work is linear in the number of possible cuts.

The stream is handled in blocks; the last, unfinished sequence of a block
starts the next one.  Nothing is dropped: each token lies in exactly one piece.
NULL and empty texts consist of the end token alone.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.bpe import codec
from curbside.llm.common import text_of

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# What a cut costs, in tokens of padding.
SENTENCE_CUT = 8
OTHER_CUT = 32
# Other cuts are possible at every so many tokens.
OTHER_CUT_EVERY = 32
BLOCK_TOKENS = 1 << 19
PIECE_COLUMNS = ("start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long")


def best_cuts(places: np.ndarray, penalties: np.ndarray, longest: int) -> np.ndarray:
    """Ends of the sequences that make padding plus penalties least.

    ``places`` are possible cuts in rising order, the last one being the end of
    the stream; no two neighbours are more than ``longest`` apart.
    """
    at, extra = [0, *places.tolist()], [0, *penalties.tolist()]
    came_from = [0] * len(at)
    # Cuts still in reach with rising cost + place: the first is the best to come from.
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])
    for k in range(1, len(at)):
        here = at[k]
        while queue[0][1] < here - longest:
            queue.popleft()
        least, _, came_from[k] = queue[0]
        # Padding is longest - (here - place), so cost + place is what differs;
        # here + cost adds up to the least of it plus the constants.
        total = least + longest + extra[k]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, here, k))
    ends, k = [], len(at) - 1
    while k:
        ends.append(at[k])
        k = came_from[k]
    return np.array(ends[::-1], np.int64)


def possible_cuts(tokens: np.ndarray, doc_ends: np.ndarray,
                  sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a stream where it may be cut, and what each cut costs."""
    cost = np.full(len(tokens) + 1, -1, np.int16)
    cost[OTHER_CUT_EVERY::OTHER_CUT_EVERY] = OTHER_CUT
    cost[1:][sentence_end[tokens]] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[len(tokens)] = 0
    places = np.flatnonzero(cost[1:] >= 0) + 1
    return places, cost[places]


class Packer:
    """Cuts one stream of documents; ``add`` and ``finish`` give rows of finished pieces."""

    def __init__(self, longest: int, sentence_end: np.ndarray, first_sequence: int):
        self.longest, self.sentence_end = longest, sentence_end
        self.sequence = first_sequence
        # Documents not yet placed: id, tokens already placed, all tokens, rest of them.
        self.waiting: list[tuple] = []
        self.size = 0

    def add(self, doc_id, tokens: np.ndarray) -> list[tuple]:
        self.waiting.append((doc_id, 0, len(tokens), tokens))
        self.size += len(tokens)
        return self.pack(False) if self.size >= BLOCK_TOKENS else []

    def finish(self) -> list[tuple]:
        return self.pack(True) if self.waiting else []

    def pack(self, last: bool) -> list[tuple]:
        docs, stream = self.waiting, np.concatenate([d[3] for d in self.waiting])
        doc_ends = np.cumsum([len(d[3]) for d in docs])
        ends = best_cuts(*possible_cuts(stream, doc_ends, self.sentence_end), self.longest)
        if not last:
            ends = ends[:-1]
        packed = int(ends[-1])
        stops = np.union1d(ends, doc_ends[doc_ends < packed])
        starts = np.concatenate([[0], stops[:-1]])
        doc_of = np.searchsorted(doc_ends, starts, "right")
        sequence_of = np.searchsorted(ends, starts, "right")
        offsets = starts - np.concatenate([[0], ends])[sequence_of]
        doc_starts = np.concatenate([[0], doc_ends])
        rows = []
        for start, stop, d, s, offset in zip(starts.tolist(), stops.tolist(), doc_of.tolist(),
                                             sequence_of.tolist(), offsets.tolist(), strict=True):
            doc_id, placed, total, _ = docs[d]
            rows.append((doc_id, placed + start - int(doc_starts[d]), stop - start,
                         zlib.crc32(stream[start:stop]), total, self.sequence + s, offset))
        self.sequence += len(ends)
        first = int(np.searchsorted(doc_ends, packed, "right"))
        self.waiting = docs[first:]
        if self.waiting and (cut := packed - int(doc_starts[first])):
            doc_id, placed, total, tokens = docs[first]
            self.waiting[0] = doc_id, placed + cut, total, tokens[cut:].copy()
        self.size = len(stream) - packed
        return rows


def packed_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                  text_column: str = "text", longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document:

    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.  A
    document's tokens are those of its text by the tokenizer file, then the end
    token.  ``start`` counts its tokens before the piece, ``offset`` those of the
    sequence.  ``ids_crc32`` is taken over the piece's ids as little-endian
    32-bit numbers.  No row moves between tasks; a task's last sequence may stay
    short.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECE_COLUMNS}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(tokenizer)
        sentence_end = np.zeros(max(encoder.tokens) + 1, bool)
        sentence_end[[i for i, t in encoder.tokens.items()
                      if t.removesuffix(encoder.end)[-1:] in (".", "!", "?")]] = True
        packer = Packer(longest, sentence_end, TaskContext.get().partitionId() << 33)
        id_type = None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", *(c.split()[0] for c in PIECE_COLUMNS.split(", "))])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(END_TOKEN)).astype("<u4", copy=False)
                if found := packer.add(doc_id.as_py(), ids):
                    yield table(found)
        if found := packer.finish():
            yield table(found)

    return rows.mapInArrow(pack, schema)
