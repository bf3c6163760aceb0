"""K-means with expiring bounds against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from curbside.llm import clustering

COLUMNS = "vec_id long, embedding array<float>, label int, cluster string"


def plain_kmeans(vectors: dict[int, list[int]], clusters: int, rounds: int):
    """Cluster and squared distance of each vector, and the final centroids."""
    def assigned():
        return {i: min((sum((a - b)**2 for a, b in zip(v, c, strict=True)), n)
                       for n, c in enumerate(centroids)) for i, v in vectors.items()}

    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]
    for _ in range(rounds):
        nearest = assigned()
        for n in range(len(centroids)):
            own = [vectors[i] for i, (_, c) in nearest.items() if c == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assigned(), centroids


def made_up(seed: int, count: int, dimensions: int, spread: float) -> dict[int, list[float]]:
    """Vectors around a few centres; some repeat, and coarse ones are often equally near."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(7)]
    found = {i: [round(x + rng.gauss(0, spread), 1) for x in rng.choice(centres)] for i in range(count)}
    return found | {count + i: found[i] for i in range(0, count, 5)}


@pytest.mark.parametrize(("clusters", "rounds", "dimensions", "spread", "size"),
                         [(16, 3, 64, 0.1, 1), (5, 6, 3, 0.6, 1), (1, 2, 4, 1.0, 1), (9, 4, 2, 0.3, 20_000)])
def test_equals_plain_kmeans(spark, clusters, rounds, dimensions, spread, size):
    vectors = {i: [x * size for x in v] for i, v in made_up(clusters, 400, dimensions, spread).items()}
    rows = spark.createDataFrame([(i, v, 0, "x") for i, v in vectors.items()], COLUMNS).repartition(5)
    as_read = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in rows.collect()}
    nearest, centroids = plain_kmeans(as_read, clusters, rounds)
    got = clustering.clustered(rows, clusters=clusters, rounds=rounds, dimensions=dimensions).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == nearest
    assert len(got) == len(vectors)
    assert all(r.centroid == centroids[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(d for d, _ in nearest.values())}


def test_odd_vectors_are_left_out_and_repeated_rows_stay(spark):
    good = [(1, [0.5, 0.5], 0, "x"), (1, [0.5, 0.5], 0, "x"), (2, [-0.5, 0.1], None, None), (None, [0.0, 0.0], 0, "x")]
    odd = [(3, None, 0, "x"), (4, [], 0, "x"), (5, [1.0], 0, "x"), (6, [1.0, None], 0, "x"),
           (7, [1.0, float("nan")], 0, "x"), (8, [float("inf"), 0.0], 0, "x"), (9, [1e30, 0.0], 0, "x")]
    got = clustering.clustered(spark.createDataFrame(good + odd, COLUMNS), clusters=3, dimensions=2)
    assert sorted((r.vec_id or 0) for r in got.collect()) == [0, 1, 1, 2]


def test_no_vectors(spark):
    assert clustering.clustered(spark.createDataFrame([], COLUMNS)).collect() == []


def test_digest_of_a_centroid(spark):
    row = spark.sql("SELECT array(-3L, 0L, 12L) AS c").select(clustering.centroid_digest(F.col("c")))
    assert row.first()[0] == hashlib.sha256(b"-3,0,12").hexdigest()
