"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint sums up its word shingles; near copies differ
in few bits.  Fingerprints at most three bits apart are linked, and documents
connected by links form a group.

Links are found without comparing all pairs.  The fingerprint is cut into two
halves; of three differing bits at most one falls into one of the halves.  So
each half is indexed once for every bit left out (its deletion variants), and
two fingerprints within reach share at least one variant.  An equality join on
the variants proposes pairs, the number of differing bits decides.

A variant shared by very many fingerprints is refined by the deletion variants
of the other half's quarters, which keeps the pairs compared per fingerprint
bounded.  A fingerprint has at most 43,744 others within three bits, so links
grow in proportion to the number of different fingerprints.

NULL and empty texts have fingerprint zero and are linked like any other.
Copies count once, so a text repeated in most rows costs no more than one.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from curbside.llm.common import saved, text_of

MAX_BITS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000
# A variant shared by more fingerprints than this is refined before pairing.
CROWDED = 256
# Each fingerprint becomes 64 variants, so few of them fill a task.
PRINTS_PER_TASK = 20_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A bit
    is set if over half the hashes of the shingles have it.  A text with fewer
    words than a shingle is hashed as a whole; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size)), strict=False))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = islice(shingles, SHINGLES_AT_ONCE)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle_words: int = 3) -> Column:
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text_of(text).cast("binary"))


def _variants(value: Column, bits: int, tag: Column) -> Column:
    """One key for each of the value's ``bits`` low bits left out, marked with ``tag``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bits - 1)),
        lambda i: F.struct(tag.cast("int").alias("part"), i.alias("without"),
                           value.bitwiseAND(F.bitwise_not(F.call_function(
                               "shiftleft", F.lit(1).cast("long"), i))).alias("rest")))


def _part(column: str, start: int, bits: int) -> Column:
    return F.shiftrightunsigned(column, start).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))


def _pairs(keyed: DataFrame, keys: list[str], max_bits: int) -> DataFrame:
    other = keyed.withColumnRenamed("print", "other")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits
    return (keyed.join(other.hint("merge"), keys).where((F.col("print") < F.col("other")) & near)
            .select("print", "other"))


def near_pairs(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``print < other`` of different fingerprints at most three bits apart.

    ``prints`` has one column ``print`` without repeats.
    """
    halves = F.concat(_variants(_part("print", 0, 32), 32, F.lit(0)),
                      _variants(_part("print", 32, 32), 32, F.lit(1)))
    key = ["part", "without", "rest"]
    tasks = 1 + prints.count() // PRINTS_PER_TASK
    variants = (prints.repartition(tasks, "print").select("print", F.explode(halves).alias("v"))
                .select("print", "v.*"))
    sharing = variants.groupBy(*key).agg(F.count(F.lit(1)).alias("sharing")).where("sharing > 1")
    # Spark takes exploded rows to be as few as before, and would send them all through the driver.
    shared = saved(variants.join(sharing.hint("merge"), key))
    few = _pairs(shared.where(F.col("sharing") <= crowded).drop("sharing"), key, MAX_BITS)
    # The fingerprints of a crowded variant agree in one half but for a bit; the
    # other half's quarters differ in at most one bit in one of them.
    other_start = F.when(F.col("part") == 0, 32).otherwise(0)
    other_half = F.when(F.col("part") == 0, _part("print", 32, 32)).otherwise(_part("print", 0, 32))
    quarters = F.concat(
        _variants(other_half.bitwiseAND(F.lit(0xFFFF).cast("long")), 16, other_start),
        _variants(F.shiftrightunsigned(other_half, 16), 16, other_start + 16))
    finer = (shared.where(F.col("sharing") > crowded)
             .select("print", *key, F.explode(quarters).alias("v"))
             .select("print", *key, F.col("v.part").alias("part2"),
                     F.col("v.without").alias("without2"), F.col("v.rest").alias("rest2")))
    many = _pairs(finer, [*key, "part2", "without2", "rest2"], MAX_BITS)
    return few.unionByName(many).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest connected node of every linked node: ``node, root``.

    ``links`` has two columns ``a, b``.  Every node is re-linked to the smallest
    of its neighbours in turn from above and below until nothing moves; the
    rounds grow with the logarithm of the longest chain, not its length.
    """
    def towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges from each neighbour of a node to the smallest neighbour (or the node)."""
        if larger:
            around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            around = edges
        least = (around.groupBy("a").agg(F.min("b").alias("least"))
                 .withColumn("least", F.least("a", "least")))
        moved = around.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return (moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(own))

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())
    state = None
    while True:
        edges = saved(towards_smallest(towards_smallest(edges, True).distinct(), False).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    ``fingerprint`` is 16 lower-case hex digits, ``component_id`` the smallest
    id reachable over links, itself included.
    """
    signed = saved(docs.select(F.col(id_column).alias("doc_id"),
                               fingerprints(text_column, shingle_words).alias("print")))
    firsts = saved(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    pairs = near_pairs(firsts.select("print"))
    roots = connected_components(pairs.toDF("a", "b")).withColumnRenamed("node", "print")
    rooted = saved(firsts.join(roots, "print", "left")
                   .withColumn("root", F.coalesce("root", "print")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(groups, "root").select("print", "component_id")
    return signed.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
