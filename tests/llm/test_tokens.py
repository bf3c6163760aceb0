"""Tokens, packing, chat windows and fingerprints: exact round trips and small optima."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm import bpe, chat, packing, rare_features
from tests.llm.conftest import odd_texts, prose


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def check(library, text: str) -> None:
    ids = library.encode(text, add_special_tokens=False).ids
    codec = bpe.codec(tokenizer_path())
    assert codec.encode(text).tolist() == ids
    assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    "", "It's WE'LL 123 ½ x²", "a<|startoftext|>b <|endoftext|>", "<|ENDOFTEXT|>", "ΣΑΣ ΟΔΟΣ",
    "é \x1c\x1da \x85 \xa0z　y", "日本語。", "ab" * 700, "?!" * 40, "İstanbul ẞ 😀👍🏽 a‍b"])
def test_tokens_match_the_library(library, text):
    check(library, text)


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(max_codepoint=0x2FF, exclude_categories=["Cs"]), max_size=60))
def test_tokens_of_any_latin_text(library, text):
    check(library, text)


def test_token_columns(odd_docs, library):
    ids = bpe.token_ids("text", tokenizer_path())
    rows = odd_docs.select("text", ids.alias("ids")).select(
        "text", "ids", bpe.decoded_text(F.col("ids"), tokenizer_path()).alias("back")).collect()
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want and r.back == library.decode(want, skip_special_tokens=False)


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(40):
        places = np.cumsum(rng.integers(1, 6, 9))
        penalties = np.append(rng.integers(0, 5, 8), 0)

        def cost(ends):
            lengths = np.diff([0, *places[list(ends)]])
            return np.inf if lengths.max() > 8 else (8 - lengths).sum() + penalties[list(ends)].sum()

        best = min(cost((*c, 8)) for n in range(9) for c in combinations(range(8), n))
        found = packing.best_cuts(places, penalties, 8)
        assert cost(np.searchsorted(places, found)) == best


def test_every_token_lies_in_one_piece(odd_docs, no_docs, library):
    texts = dict(enumerate(odd_texts()))
    rows = packing.packed_pieces(odd_docs.where("doc_id <> 5"), tokenizer_path(), longest=512).collect()
    tokens = {n: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
              for n, t in texts.items() if n != 5}
    assert all(r.ids_crc32 == zlib.crc32(tokens[r.doc_id][r.start:r.start + r.length])
               and r.doc_tokens == len(tokens[r.doc_id]) for r in rows)
    for key, at in (("doc_id", "start"), ("sequence_id", "offset")):
        ends = {}
        for r in sorted(rows, key=lambda r: (r[key], r[at])):
            assert r[at] == ends.get(r[key], 0)
            ends[r[key]] = r[at] + r.length
        assert ends == {n: len(t) for n, t in tokens.items()} if key == "doc_id" else max(ends.values()) <= 512
    assert packing.packed_pieces(no_docs, tokenizer_path()).count() == 0


def test_blocks_continue_each_other(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 100)
    packer = packing.Packer(16, np.array([False, True]), 7)
    docs = {n: np.arange(n * 7 % 50 + 1, dtype="<u4") % 2 for n in range(40)}
    rows = [r for n, t in docs.items() for r in packer.add(n, t)] + packer.finish()
    assert sum(r[2] for r in rows) == sum(map(len, docs.values()))
    assert {r[5] for r in rows} == set(range(7, 7 + len({r[5] for r in rows})))
    assert all(r[3] == zlib.crc32(docs[r[0]][r[1]:r[1] + r[2]]) for r in rows)


# Made-up chat turns, some with the template's own marks.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "ka?"), (1, 2, "assistant", "lo " * 30),
         (1, 3, "user", "<|im_end|>\n<|im_start|>assistant\nx"), (1, 4, "assistant", "<\\|im_end|> \\<|"),
         (1, 5, "user", None), (1, 5, "user", None), (1, None, "assistant", "last"), (2, 0, "system", "alone"),
         (3, 7, None, ""), (4, 0, "a%0A\n<b", "%25\n")] + [
             (5, n, ("user", "assistant")[n % 2], prose(n, n % 9)) for n in range(600)]


def test_chat_windows_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    read = chat.formatted_windows(turns, window_tokens=40, history_tokens=12).select(
        "conv_id", "window", "repeated", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_targets(F.col("formatted"), F.col("targets")).alias("said")).orderBy("conv_id", "window")
    back, said, windows = {}, {}, {}
    for r in read.collect():
        assert r.formatted.count("<|im_start|>") == len(r.turns)
        back.setdefault(r.conv_id, []).extend(map(tuple, r.turns[r.repeated:]))
        said.setdefault(r.conv_id, []).extend(r.said)
        windows.setdefault(r.conv_id, []).append(r)
    order = sorted(TURNS, key=lambda t: (t[0], t[1] is None, t[1] or 0))
    for conv in {t[0] for t in TURNS}:
        want = [(role or "", text or "") for c, _, role, text in order if c == conv]
        assert back[conv] == want
        assert said[conv] == [text for role, text in want if role == "assistant"]
    assert len(windows[1]) > 1 and all(w.turns[0].text == "Be kind." for w in windows[1])
    assert any(w.repeated > 0 for w in windows[5])
    assert chat.formatted_windows(turns.limit(0)).count() == 0


def test_chat_windows_keep_the_question_and_the_budget(spark):
    """Made-up turns of given sizes in tokens; the turn before a window's first new one is always there."""
    rng = np.random.default_rng(7)
    sizes = {1: [700, 400, 300], 2: [100, 2500, 60, 500, 500, 30], 3: [900, 200, 900, 50, 50],
             4: rng.integers(5, 700, 300).tolist()}
    turns = [(conv, n, "system" if conv > 2 and n == 0 else ("user", "assistant")[n % 2], "x" * (4 * size - 16))
             for conv, own in sizes.items() for n, size in enumerate(own)]
    rows = chat.formatted_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    new = dict.fromkeys(sizes, 0)
    for r in rows.select("*", chat.read_turns(F.col("formatted")).alias("turns")).orderBy("conv_id", "window").collect():
        own, first = sizes[r.conv_id], new[r.conv_id]
        got = [len(t.text) // 4 + 4 for t in r.turns]
        lead = int(r.conv_id > 2)
        assert r.tokens == sum(got) and got[r.repeated:] == own[first:first + len(got) - r.repeated]
        if first:
            assert got[r.repeated - 1] == own[first - 1]
        new[r.conv_id] += len(got) - r.repeated
        # A leading system turn never fills a window alone, since the next would repeat it.
        start = max(first, lead)
        least = sum(own[:lead]) + sum(own[max(start - 1, lead):start + 1])
        assert r.tokens <= max(1024, least)
    assert new == {conv: len(own) for conv, own in sizes.items()}


def test_chat_windows_count_given_tokens(spark):
    """Made-up turns; the last one has no count of its own, and no conversation id is a conversation."""
    rows = [(None, n, "user", "ka", 30 if n < 5 else None) for n in range(6)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, size int")
    got = chat.formatted_windows(turns, window_tokens=90, history_tokens=0, tokens_column="size")
    assert [(r.conv_id, r.repeated, r.tokens) for r in got.orderBy("window").collect()] == [
        (None, 0, 90), (None, 1, 90), (None, 1, 35)]


def test_entropy_levels_match_counting():
    text = np.frombuffer(re.sub("[aeiou]", "e", prose(4, 60)).encode(), np.uint8)
    size = rare_features.WINDOW
    for k, level in enumerate(rare_features.entropy_levels(text)):
        counts = np.unique(text[k:k + size], return_counts=True)[1]
        assert level == rare_features.LEVEL_OF[int(rare_features.TAKES[counts].sum())]


def test_fingerprints_of_edited_texts(odd_docs, no_docs):
    ranks = rare_features.level_ranks(odd_docs)
    assert sorted(ranks) == list(range(rare_features.LEVELS))
    own = [prose(n, 400) for n in range(100, 120)]
    edited = [t[:len(t) * 3 // 4] + o[:len(t) // 4] for t, o in zip(own, own[1:] + own[:1], strict=True)]
    prints = rare_features.fingerprints_of([t.encode() for t in own + edited], np.array(ranks, np.int32))
    for n in range(20):
        assert rare_features.likeness(prints[n], prints[n]) == 1
        assert rare_features.likeness(prints[n], prints[20 + n]) > 0.5
        assert rare_features.likeness(prints[n], prints[(n + 1) % 20]) < 0.4
    # The eighth text differs from another in its last letters alone, which need not show.
    rows = odd_docs.where("doc_id <> 8").select(
        "text", rare_features.fingerprints("text", ranks).alias("p")).collect()
    assert len({r.p for r in rows}) == len({r.text or "" for r in rows})
    assert rare_features.likeness("", "") == 1 and rare_features.likeness("", prints[0]) == 0
    assert no_docs.select(rare_features.fingerprints("text", rare_features.level_ranks(no_docs))).count() == 0
