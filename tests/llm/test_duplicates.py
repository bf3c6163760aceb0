"""Near and exact duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from curbside.llm import exact_dedup, line_chunks, simhash
from tests.llm.conftest import odd_texts, prose


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    """Smallest id reachable from each id, comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_of_odd_texts(odd_docs):
    prints = {n: slow_fingerprint(t) for n, t in enumerate(odd_texts())}
    want = slow_groups(prints)
    got = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(got) == len(prints) + 1
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (n, f"{prints[n]:016x}", want[n]) for n in prints}


@pytest.mark.parametrize("crowded", [2, 1000])
def test_no_link_is_lost(spark, crowded):
    """Fingerprints around a few centres, with crowded variants refined or not."""
    import random
    rng = random.Random(5)
    prints = {0, -1, 1 << 62}
    for _ in range(6):
        centre = rng.getrandbits(63)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4)))
                   for _ in range(25)}
    want = {(a, b) for a in prints for b in prints
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    rows = spark.createDataFrame([(p,) for p in prints], "print long")
    assert {tuple(r) for r in simhash.near_pairs(rows, crowded).collect()} == want


def test_fingerprint_variants_never_pass_through_the_driver(spark, monkeypatch, capsys):
    """There are 64 of each fingerprint, so even those of a small table are many."""
    def explained(df):
        df.explain()
        return df.checkpoint()

    monkeypatch.setattr(simhash, "saved", explained)
    simhash.near_pairs(spark.range(100).select(F.col("id").alias("print"))).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, 103), (103, 101)]
    got = dict(simhash.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 103: 100}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(n, 80) for n in range(30, 34))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, c), (7, d), (8, d), (None, d), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (9, None)], key=str)


def test_exact_duplicates_of_odd_texts(odd_docs):
    texts = [(n, t or "") for n, t in enumerate(odd_texts())]
    texts.append(texts[5])
    copies = defaultdict(list)
    for n, t in texts:
        copies[re.sub(r"[\x20\x09-\x0D]", "", t)].append((-len(t), n))
    got = exact_dedup.duplicate_groups(odd_docs, per_bucket=2).collect()
    want = []
    for n, t in texts:
        bare = re.sub(r"[\x20\x09-\x0D]", "", t)
        keep = min(copies[bare])[1]
        want.append((n, keep, len(copies[bare]), keep == n, hashlib.sha256(bare.encode()).hexdigest()))
    assert sorted(map(tuple, got)) == sorted(want)


def test_directory_splits_overfull_buckets_only():
    sizes = {0: 5, 1: 5, 2: 1, 9: 3, 15: 9}
    buckets = exact_dedup.grown_directory(sizes, 6, bits=4)
    assert buckets == [(0, 4), (1, 4), (2, 3), (4, 2), (8, 2), (12, 3), (14, 4), (15, 4)]
    assert exact_dedup.grown_directory({}, 6, bits=4) == [(0, 0)]


def test_repeated_passage_goes_wherever_it_stands(spark):
    """A passage of made-up lines, inserted into different texts at different places."""
    passage = prose(50, 200)
    own = [prose(60 + n, 150) for n in range(4)]
    texts = [own[0] + "\n" + passage, passage + "\n" + own[1], own[2] + "\n" + passage + "\n" + prose(70, 40),
             own[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_chunks.without_repeated_chunks(docs).collect()}
    assert got[0] == texts[0] and got[3] == texts[3]
    for n in (1, 2):
        assert len(got[n]) < len(texts[n]) - 0.6 * len(passage)
        assert set(own[n].split("\n")) <= set(got[n].split("\n"))


@pytest.mark.parametrize("counts", [(25, 25), (40, 9, 30), (13, 13, 13, 13), (30, 20, 5), (12, 3, 20, 9, 8)])
def test_repeated_passage_of_few_lines_goes_whole(spark, counts):
    """Made-up passages of two to five lines, none of them long, between lines of different texts."""
    said = prose(80, sum(counts)).split()
    passage = "\n".join(" ".join(said[sum(counts[:n]):sum(counts[:n + 1])]) for n in range(len(counts)))
    own = [prose(90 + n, 30) for n in range(6)]
    docs = spark.createDataFrame([(n, f"{own[n]}\n{passage}\n{own[n + 3]}") for n in range(3)],
                                 "doc_id long, text string")
    got = dict(line_chunks.without_repeated_chunks(docs).collect())
    assert got == {0: f"{own[0]}\n{passage}\n{own[3]}", 1: f"{own[1]}\n{own[4]}", 2: f"{own[2]}\n{own[5]}"}


def test_a_passage_repeated_without_a_gap_stays_once(spark):
    line = prose(81, 10).replace("\n", " ")
    docs = spark.createDataFrame([(1, "\n".join([line] * 12))], "doc_id long, text string")
    assert line_chunks.without_repeated_chunks(docs).first().text == "\n".join([line] * 5)


def test_a_long_line_is_a_chunk_and_short_lines_stay(spark):
    line = " ".join(["ka lo mi"] * 20)
    docs = spark.createDataFrame([(1, f"ka\n{line}\nlo"), (2, f"mi\n{line}\nlo"), (3, "lo"), (4, None)],
                                 "doc_id long, text string")
    got = dict(line_chunks.without_repeated_chunks(docs).collect())
    assert got == {1: f"ka\n{line}\nlo", 2: "mi\nlo", 3: "lo", 4: None}


def test_line_chunks_join_back_to_the_text(odd_docs):
    joined = odd_docs.where("text is not null").select(
        "text", F.array_join(F.transform(line_chunks.line_chunks(F.col("text")),
                                         lambda c: c["lines"]), "\n").alias("joined"))
    assert joined.where("text <> joined").count() == 0


def test_extra_columns_may_clash(odd_docs, no_docs):
    clashing = odd_docs.withColumns({n: F.lit(1) for n in ("surplus", "doc", "version", "print", "place")})
    got = line_chunks.without_repeated_chunks(clashing)
    assert got.columns == clashing.columns and got.count() == clashing.count()
    assert simhash.near_duplicate_groups(clashing).count() == clashing.count()
    assert exact_dedup.duplicate_groups(clashing).count() == clashing.count()
    for empty in (simhash.near_duplicate_groups(no_docs), exact_dedup.duplicate_groups(no_docs),
                  line_chunks.without_repeated_chunks(no_docs)):
        assert empty.count() == 0
