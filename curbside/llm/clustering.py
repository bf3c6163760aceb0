"""K-means clustering that rescans only vectors whose nearest centroid may have changed.

For each vector the gap between its distances to the second nearest and to the
nearest centroid is kept.  Moving centroids can close that gap by no more than
they drift.  Each cluster has a heap of its members' gaps and one number, the
drift it has accumulated: while the least gap exceeds it, no member can have
changed its cluster.  Members whose gaps have expired are popped and compared
with all centroids again.

Vectors become whole numbers first, so that distances, sums and centroids are
exact and don't depend on the order in which tasks finish.  Vectors stay in the
blocks in which they were read.  After each round a task hands on only sums of the
vectors that moved, so the driver holds the centroids and nothing that grows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import stored

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
# Whole numbers up to here have distances that fit into 64 bits.
LARGEST = 1 << 27
# Gaps count as closed a little early, since their square roots are rounded.
ROUNDING = 1e-6
BLOCK = "vectors binary, kind string, clusters binary, sizes binary, gaps binary, members binary"


def usable(vectors: Column, dimensions: int, scale: int) -> Column:
    """True for vectors with the right number of components, all finite and in range."""
    in_range = F.forall(vectors, lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vectors) == dimensions) & in_range, F.lit(False))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    # Doubles are exact up to 2^53 and much faster to multiply.
    kind = np.float64 if 4 * largest**2 * vectors.shape[1] < 1 << 53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    found = (v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)
    return found.astype(np.int64)


class Block:
    """Vectors of one block, the cluster of each, and a heap of gaps for each cluster."""

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray,
                 heaps: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.clusters, self.heaps = vectors, clusters, heaps

    @classmethod
    def unassigned(cls, vectors: np.ndarray, centroids: int) -> Block:
        """No vector has a cluster yet."""
        empty = np.empty(0), np.empty(0, np.int32)
        return cls(vectors, np.full(len(vectors), -1, np.int32), [empty] * centroids)

    @classmethod
    def from_row(cls, row: dict) -> Block:
        kind = np.dtype(row["kind"])
        clusters = np.frombuffer(row["clusters"], np.int32).copy()
        ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))[:-1]
        heaps = zip(np.split(np.frombuffer(row["gaps"]), ends),
                    np.split(np.frombuffer(row["members"], np.int32), ends), strict=True)
        vectors = np.frombuffer(row["vectors"], kind).reshape(len(clusters), -1)
        return cls(vectors, clusters, list(heaps))

    def to_row(self) -> list:
        low, high = self.vectors.min(initial=0), self.vectors.max(initial=0)
        kind = next(k for k in ("i1", "i2", "i4") if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
        return [self.vectors.astype(kind).tobytes(), kind, self.clusters.tobytes(),
                np.array([len(g) for g, _ in self.heaps], np.int64).tobytes(),
                np.concatenate([g for g, _ in self.heaps]).tobytes(),
                np.concatenate([m for _, m in self.heaps]).astype(np.int32).tobytes()]

    def expired(self, drifted: np.ndarray) -> np.ndarray:
        """Takes the members whose gap is used up out of the heaps."""
        found = list(np.flatnonzero(self.clusters < 0))
        for cluster, (gaps, members) in enumerate(self.heaps):
            if not len(gaps) or gaps[0] > drifted[cluster]:
                continue      # the least gap still holds, so all do
            heap = list(zip(gaps.tolist(), members.tolist(), strict=True))
            while heap and heap[0][0] <= drifted[cluster]:
                found.append(heapq.heappop(heap)[1])
            self.heaps[cluster] = _columns(heap)
        return np.array(found, np.int64)

    def assign(self, centroids: np.ndarray, drifted: np.ndarray) -> np.ndarray:
        """Moves vectors to their nearest centroid; what that adds to each cluster's sum and size."""
        moved = np.zeros((len(centroids), self.vectors.shape[1] + 1), np.int64)
        rescanned = self.expired(drifted)
        if not len(rescanned):
            return moved
        vectors = self.vectors[rescanned].astype(np.int64)
        distances = squared_distances(vectors, centroids)
        nearest = distances.argmin(1)      # the first, so the smallest number, of equals
        two = np.sqrt(np.partition(distances, 1, 1)[:, :2]) if len(centroids) > 1 else None
        gaps = np.full(len(nearest), np.inf) if two is None else two[:, 1] - two[:, 0] - ROUNDING
        gaps += drifted[nearest]
        before = self.clusters[rescanned]
        counted = np.column_stack([vectors, np.ones(len(vectors), np.int64)])
        np.add.at(moved, nearest, counted)
        np.subtract.at(moved, before[before >= 0], counted[before >= 0])
        self.clusters[rescanned] = nearest
        for cluster in np.unique(nearest):
            own = nearest == cluster
            heap = list(zip(*(c.tolist() for c in self.heaps[cluster]), strict=True))
            heap += zip(gaps[own].tolist(), rescanned[own].tolist(), strict=True)
            heapq.heapify(heap)
            self.heaps[cluster] = _columns(heap)
        return moved


def _columns(heap: list[tuple[float, int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([g for g, _ in heap], np.float64), np.array([m for _, m in heap], np.int32)


def clustered(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
              clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
              scale: int = SCALE, seed: int = 1) -> DataFrame:
    """One row per vector: ``vec_id, cluster, distance``, with figures of its cluster.

    A component x becomes floor(scale * x).  Vectors with another number of
    components, or with a missing, non-finite or huge one, are left out.  The first
    centroids are the vectors with the smallest SHA-256 of ``seed:id``.  In each round
    all vectors join the nearest centroid (of equally near ones the first), which then
    moves to their mean, rounded down; centroids without vectors stay.  At the end vectors join
    the nearest once more.

    ``distance`` is squared; ``cluster_inertia`` and ``inertia`` are its sums over the
    cluster and over all vectors.  ``centroid`` holds the cluster's final centroid.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector")) \
        .where(usable(F.col("vector"), dimensions, scale))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = whole_numbers(np.array([r.vector for r in first]).reshape(len(first), dimensions), scale)
    drifted = np.zeros(len(centroids))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
                block = Block.unassigned(whole_numbers(flat.reshape(-1, dimensions), scale), len(centroids))
                yield _block_row(batch["vec_id"], block, block.assign(centroids, drifted))

    schema = f"ids array<{id_type}>, {BLOCK}, moved array<long>"
    state = stored(rows.mapInArrow(blocks, schema))
    totals = np.zeros((len(centroids), dimensions + 1), np.int64)
    for _ in range(rounds):
        sums = state.select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col").alias("added"))
        for row in sums.collect():      # a number for each centroid and dimension
            totals.flat[row.pos] += row.added
        before = centroids
        filled = totals[:, -1:] > 0
        centroids = np.where(filled, totals[:, :-1] // np.maximum(totals[:, -1:], 1), before)
        drifted = drifted + _closing_speed(np.sqrt(((centroids - before).astype(float)**2).sum(1)))
        state = stored(_next_round(state, schema, centroids, drifted))
    return _with_figures(spark, _distances(state, id_type, centroids), centroids)


def _closing_speed(drift: np.ndarray) -> np.ndarray:
    """How much a round closes the gaps of each cluster: its own drift and the largest other one."""
    others = [np.delete(drift, c).max(initial=0) for c in range(len(drift))]
    return drift + np.array(others) + ROUNDING


def _block_row(ids: pa.Array, block: Block, moved: np.ndarray) -> pa.RecordBatch:
    names = ["ids", *(c.split()[0] for c in BLOCK.split(", ")), "moved"]
    kinds = [pa.list_(ids.type), *(pa.string() if "string" in c else pa.binary() for c in BLOCK.split(", "))]
    own = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    values = [pa.array([v], k) for v, k in zip(block.to_row(), kinds[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [own, *values, pa.array([moved.ravel()], pa.list_(pa.int64()))], names)


def _rows_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Block]]:
    columns = [c.split()[0] for c in BLOCK.split(", ")]
    for n in range(batch.num_rows):
        yield batch["ids"][n].values, Block.from_row({c: batch[c][n].as_py() for c in columns})


def _next_round(state: DataFrame, schema: str, centroids: np.ndarray, drifted: np.ndarray) -> DataFrame:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _rows_of(batch):
                yield _block_row(ids, block, block.assign(centroids, drifted))

    return state.mapInArrow(step, schema)


def _distances(state: DataFrame, id_type: str, centroids: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _rows_of(batch):
                away = np.empty(len(ids), np.int64)
                for cluster in np.unique(block.clusters):
                    own = block.clusters == cluster
                    away[own] = squared_distances(block.vectors[own].astype(np.int64),
                                                  centroids[cluster:cluster + 1])[:, 0]
                yield pa.RecordBatch.from_arrays([ids, pa.array(block.clusters), pa.array(away)],
                                                 ["vec_id", "cluster", "distance"])

    return state.drop("moved").mapInArrow(measure, f"vec_id {id_type}, cluster int, distance long")


def _with_figures(spark, rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    rows = stored(rows)
    inertia = {r.cluster: r.inertia for r in
               rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    figures = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
