"""Divergence of sources against a plain version over all terms and pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from curbside.llm import divergence
from tests.llm.conftest import COLUMNS, prose


def plain_audit(docs, least_docs=3, top_terms=200):
    """All rows by the definition, with every term of a language for every pair."""
    used, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        used[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    found = set()
    for lang, seen in in_docs.items():
        kept = [t for t, n in seen.items() if n >= least_docs]
        sources = [s for g, s in used if g == lang]
        whole = sum((used[lang, s] for s in sources), Counter())

        def chances(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        of_source, of_lang = {s: chances(used[lang, s]) for s in sources}, chances(whole)
        for s in sources:
            p = of_source[s]
            pairs = [(-sum((p[t] - q[t])**2 // q[t] for t in kept), other.encode())
                     for other, q in of_source.items() if other != s]
            own = [(-((p[t] - of_lang[t])**2 // of_lang[t]), t.encode()) for t in kept
                   if used[lang, s][t] and p[t] > of_lang[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:top_terms])):
                found |= {(lang, s, part, item.decode(), -value, rank)
                          for rank, (value, item) in enumerate(items, 1)}
    return found


def made_up_docs():
    rng = random.Random(3)
    docs = [(rng.choice(["xa", "xb"]), rng.choice("abcdee"), prose(rng.randint(0, 40), 60) + " É" * rng.randint(0, 2))
            for _ in range(150)]
    return docs + [(None, "a", "One two ONE"), ("xa", None, None), ("xa", "empty", ""), ("xc", "a", "1 2 3"),
                   ("xc", "b", None), ("xd", "a", "Zwei\tzwei"), ("xd", "b", "zwei"), ("xd", "b", "zwei-zwei ÄÄ")]


@pytest.mark.parametrize(("at_once", "pairs"), [(500_000, 1 << 21), (50, 7)])
def test_equals_plain_audit(spark, at_once, pairs):
    """Also when tasks hand on many small runs and compare a few sources at a time."""
    docs = made_up_docs()
    rows = spark.createDataFrame([(n, text, lang, source, 0) for n, (lang, source, text) in enumerate(docs)],
                                 COLUMNS).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000 if pairs > 7 else 11)
    try:
        got = divergence.source_divergence(rows, top_terms=20, postings_at_once=at_once,
                                           pairs_at_once=pairs).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_audit(docs, top_terms=20)


def test_odd_documents_and_no_documents(odd_docs, no_docs):
    docs = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    assert {tuple(r) for r in divergence.source_divergence(odd_docs).collect()} == plain_audit(docs)
    assert divergence.source_divergence(no_docs).collect() == []
