"""How far the sources of a language differ in the terms they use.

Counting takes one pass.  Each task gathers postings -- how often a source uses
a term, and in how many documents -- until its memory is full, then hands them on
as a run sorted by term and starts afresh.  A shuffle brings all entries of a term
into one shard and merges the runs there by a sort that spills, so a frequent term
needs no more memory than a rare one.

Two sources are compared over all terms of their language, also those that neither
uses.  Most terms are missing in at least one of the two.  What those contribute
follows from how many terms a source uses how often.  Only where both use a term a
correction is added, in a stream over the shards.

Probabilities are whole numbers in billionths, so results are exact.  NULL texts,
languages and sources count as empty.  A term is a run of letters, that is of A-Z in
either case and of characters beyond ASCII.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import stored, text_of, words_table

LEAST_DOCS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
TERMS = words_table(string.ascii_lowercase)
# Postings that a task gathers before it hands them on.
POSTINGS_AT_ONCE = 500_000
# Pairs of sources that a task compares at once.
PAIRS_AT_ONCE = 1 << 21
# A posting's number of documents and of occurrences share one number.
DOC = 1 << 40


def postings(rows: DataFrame, at_once: int) -> DataFrame:
    """Runs of ``lang, source, term, count, docs``, each sorted by term."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], dict[bytes, int]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")),
                                          strict=True):
                block = groups.setdefault((lang, source), {})
                held -= len(block)
                known = block.get
                for term, count in Counter(text.translate(TERMS).split()).items():
                    block[term] = known(term, 0) + count + DOC
                held += len(block)
                if held >= at_once:
                    yield from map(run, groups.items())
                    groups, held = {}, 0
        yield from map(run, groups.items())

    def run(group: tuple[tuple[str, str], dict[bytes, int]]) -> pa.RecordBatch:
        (lang, source), block = group
        terms = sorted(block)
        packed = np.fromiter(map(block.__getitem__, terms), np.int64, len(terms))
        same = [pa.array([v], pa.string()).take(pa.array(np.zeros(len(terms), np.int8)))
                for v in (lang, source)]
        return pa.RecordBatch.from_arrays(
            [*same, pa.array(terms, pa.binary()).cast(pa.string()), pa.array(packed % DOC),
             pa.array(packed // DOC)], ["lang", "source", "term", "count", "docs"])

    return rows.mapInArrow(gather, "lang string, source string, term string, count long, docs long")


def term_counts(rows: DataFrame, least_docs: int, at_once: int) -> DataFrame:
    """``lang, term, source, count, lang_count, first`` of terms in enough documents.

    ``lang_count`` is the term's count in its language; ``first`` is true in one row of each term.
    """
    shards = postings(rows, at_once).repartition("lang", "term")
    merged = shards.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"),
                                                          F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    return merged.select(
        "lang", "term", "source", "count", F.sum("count").over(of_term).alias("lang_count"),
        F.sum("docs").over(of_term).alias("docs"),
        (F.min("source").over(of_term) == F.col("source")).alias("first")
    ).where(F.col("docs") >= least_docs).drop("docs")


def billionths(count: Column, total: Column) -> Column:
    """Smoothed probability of a term: 1 + floor(a billion * (count + 1) / total)."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(BILLION)
    return F.call_function("div", scaled, total.cast("decimal(20,0)")) + 1


def surprise(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)"""
    return F.call_function("div", (p - q) * (p - q), q)


def group_sizes(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each source of a language, also without terms, with what its probabilities need.

    ``total`` and ``lang_total`` divide the counts of the source and of its language,
    ``terms`` is the language's number of terms, ``unseen`` the probability of a
    term that the source lacks.
    """
    of_lang = Window.partitionBy("lang")
    used = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"),
                                                F.sum(F.col("first").cast("long")).alias("v"))
    n, v = (F.coalesce(c, F.lit(0)) for c in ("n", "v"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").select(
        "lang", "source", n.alias("n"), F.sum(v).over(of_lang).alias("terms"),
        F.sum(n).over(of_lang).alias("lang_n"))
    return groups.select(
        "lang", "source", "terms", F.greatest(F.col("n") + F.col("terms"), F.lit(1)).alias("total"),
        (F.col("lang_n") + F.col("terms")).alias("lang_total")
    ).withColumn("unseen", billionths(F.lit(0), F.col("total")))


def shared_term_corrections(probable: DataFrame, at_once: int) -> DataFrame:
    """``lang, source, item, value`` for terms that both sources use, as partial sums.

    ``value`` is what the terms contribute, less what they would if each were missing
    in the one source or the other.
    """
    shards = probable.select("lang", "term", "source", "p", "unseen").repartition("lang", "term") \
        .sortWithinPartitions("lang", "term")

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            last = (rows["lang"] == rows["lang"].iat[-1]) & (rows["term"] == rows["term"].iat[-1])
            rest = rows[last]      # the next batch may go on with this term
            yield from pair_sums(rows[~last], at_once)
        if rest is not None:
            yield from pair_sums(rest, at_once)

    return shards.mapInArrow(correct, "lang string, source string, item string, value long")


def pair_sums(rows: pd.DataFrame, at_once: int) -> Iterator[pa.RecordBatch]:
    """Corrections of every pair of sources, summed over about ``at_once`` pairs of rows."""
    if rows.empty:
        return
    new_term = (rows["term"] != rows["term"].shift()) | (rows["lang"] != rows["lang"].shift())
    starts = np.flatnonzero(new_term)
    sizes = np.diff(np.append(starts, len(rows)))
    start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)      # of each row's term
    group, names = pd.factorize(pd.MultiIndex.from_frame(rows[["lang", "source"]]))
    p, unseen = rows["p"].to_numpy(), rows["unseen"].to_numpy()
    ends = np.cumsum(size)
    low = 0
    while low < len(rows):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + at_once, "right")))
        a = np.repeat(np.arange(low, high), size[low:high])
        b = start[a] + np.arange(len(a)) - (ends[a] - size[a] - done)
        other = group[a] != group[b]
        a, b = a[other], b[other]
        value = _surprise(p[a], p[b]) - _surprise(p[a], unseen[b]) \
            - _surprise(unseen[a], p[b]) + _surprise(unseen[a], unseen[b])
        sums = pd.Series(value).groupby(group[a].astype(np.int64) * len(names) + group[b]).sum()
        one, two = names[sums.index // len(names)], names[sums.index % len(names)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(one.get_level_values(0), pa.string()), pa.array(one.get_level_values(1), pa.string()),
             pa.array(two.get_level_values(1), pa.string()), pa.array(sums.to_numpy(), pa.int64())],
            ["lang", "source", "item", "value"])
        low = high


def _surprise(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q)**2 // q


def source_pairs(groups: DataFrame, probable: DataFrame, at_once: int) -> DataFrame:
    """``lang, source, item, value``: how far each source is from each other one of its language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("unseen").alias("item_unseen"))
    own, its = F.col("unseen"), F.col("item_unseen")
    pairs = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    neither = pairs.select("lang", "source", "item", (F.col("terms") * surprise(own, its)).alias("value"))
    # Terms by how often a source uses them, as if the other source lacked them all.
    usage = probable.groupBy("lang", "source", "unseen", "p").agg(F.count(F.lit(1)).alias("n"))
    one = usage.join(other, "lang").where(F.col("source") != F.col("item"))
    p, n = F.col("p"), F.col("n")
    as_source = F.struct("source", "item", (n * (surprise(p, its) - surprise(own, its))).alias("value"))
    as_item = F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                       (n * (surprise(its, p) - surprise(its, own))).alias("value"))
    one_has_it = one.select("lang", F.explode(F.array(as_source, as_item)).alias("x")).select("lang", "x.*")
    parts = neither.unionByName(one_has_it).unionByName(shared_term_corrections(probable, at_once))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                      source_column: str = "source", least_docs: int = LEAST_DOCS,
                      top_terms: int = TOP_TERMS, postings_at_once: int = POSTINGS_AT_ONCE,
                      pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Rows of ``lang, source, part, item, value, rank`` for every source of a language.

    Part ``pair`` ranks all other sources of the language by how far they are away,
    part ``term`` the terms that set the source apart from its language, the first
    ``top_terms`` of them.  Only terms in at least ``least_docs`` documents of the language count.
    """
    rows = docs.select(text_of(lang_column).alias("lang"), text_of(source_column).alias("source"),
                       text_of(text_column).cast("binary").alias("text"))
    counts = stored(term_counts(rows, least_docs, postings_at_once))
    groups = stored(group_sizes(rows, counts))
    probable = counts.join(groups, ["lang", "source"]).withColumn("p", billionths(F.col("count"), F.col("total")))
    pairs = source_pairs(groups, probable, pairs_at_once).select("lang", "source", F.lit("pair").alias("part"),
                                                          "item", "value")
    of_lang = billionths(F.col("lang_count"), F.col("lang_total"))
    terms = probable.withColumn("q", of_lang).where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        surprise(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order))
                         .where(F.col("rank") <= top_terms)))
