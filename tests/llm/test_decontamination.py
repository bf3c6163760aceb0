"""Benchmark passages in documents against a search of every window at every word."""

from __future__ import annotations

import random
import re

import pytest

from curbside.llm import decontamination
from tests.llm.conftest import COLUMNS, odd_texts, prose


def words(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_search(text, items, size=10):
    """Number of words, the marked ones, and the items found."""
    own, marked, found = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        n = min(size, len(passage))
        for start in range(len(passage) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at:at + n] == passage[start:start + n]:
                    marked |= set(range(at, at + n))
                    found.add(item)
    return len(own), marked, found - {None}


def compare(spark, texts, items, **settings):
    docs = spark.createDataFrame([(n, t, None, None, 0) for n, t in enumerate(texts)], COLUMNS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_passages(docs, benchmark, **settings).collect()
    assert len(got) == len(texts)
    for r in got:
        marked = {w for run in r.passages for w in range(run.start, run.start + run.length)}
        assert sum(run.length for run in r.passages) == len(marked)
        assert (r.n_words, marked, set(r["items"])) == plain_search(texts[r.doc_id], items)
        assert len(r["items"]) == len(set(r["items"]))


@pytest.mark.parametrize("item_bytes", [1 << 22, 300])
def test_equals_plain_search(spark, item_bytes):
    """Also when the items are searched in many parts."""
    rng = random.Random(4)
    items = [(n, prose(n, rng.randint(5, 30))) for n in range(12)]
    items += [(20, "Ab ab AB"), (21, "só-1"), (22, ""), (23, None), (None, prose(90, 12)), (0, items[0][1]),
              (24, items[1][1]), (25, "to be or not to be or not to be or not to be")]
    texts = odd_texts()[:9]
    for n in range(25):
        passage = items[n % 12][1].split()
        cut = passage[rng.randint(0, 6):len(passage) - rng.randint(0, 6)]
        texts.append(" ".join([prose(n + 50, rng.randint(0, 30)), ", ".join(cut).upper(), prose(n, 8)]))
    texts += ["ab ab ab ab", "AB. Ab; ab", "x só 1 y", prose(90, 12), "or not to be " * 9, "to be or not " * 3]
    compare(spark, texts, items, item_bytes=item_bytes)


def test_empty_tables_and_other_columns(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "a b", 2)], "item_id int, text string, passages int")
    assert decontamination.benchmark_passages(no_docs, items).collect() == []
    got = decontamination.benchmark_passages(odd_docs.withColumnRenamed("lang", "items"), items.limit(0))
    assert got.count() == odd_docs.count()
    assert got.where("size(passages) > 0 OR size(items) > 0").isEmpty()
