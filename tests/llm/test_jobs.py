"""The corpus jobs on small made-up tables, against plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from tokenizers import Tokenizer

from curbside.llm import chat, jobs, language_id, quality, rare_features
from tests.llm.conftest import COLUMNS, odd_texts, prose


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of_docs() -> list[tuple]:
    """Two invented languages, every third text junk, every fourth with an invented insult; odd texts."""
    rows = []
    for n in range(100):
        words = prose(2000 + n, 70, "xb" if n % 2 else "xa").split(" ")
        if n % 3 == 0:
            words = [w + " ###" for w in words]
        if n % 4 == 0:
            words[5::10] = ["zorgle"] * len(words[5::10])
        rows.append((n, " ".join(words), "xb" if n % 2 else "xa", "s", 1))
    return rows + [(200 + n, t, None, None, None) for n, t in enumerate(odd_texts())]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows_of_docs(), COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n % 3 != 0), int(n % 4 == 0)) for n in range(100)] + [(200, None, None), (999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(3, prose(2001, 70, "xb")), (30, prose(2002, 70)), (4, "nothing of this kind"), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(("job", "parts", "held_out", "threshold", "label"), [
    (jobs.toxic_documents, 3, 1, 0.7, lambda n: n % 4 == 0), (jobs.document_quality, 5, 0, 0.3, lambda n: n % 3 != 0)])
def test_scores_of_held_out_documents(spark, data_dir, job, parts, held_out, threshold, label):
    got = {r.doc_id: r for r in job(spark, data_dir).collect()}
    assert sorted(got) == sorted(r[0] for r in rows_of_docs())
    for n, r in got.items():
        assert r.held_out == (zlib.crc32(str(n).encode()) % parts == held_out)
        assert r.predicted == int(r.score >= threshold) and 0 <= r.score <= 1
    new = [n for n, r in got.items() if r.held_out and n < 100]
    assert sum(got[n].predicted == label(n) for n in new) / len(new) > 0.9


def test_languages_of_held_out_documents(spark, data_dir):
    got = {r.doc_id: r for r in jobs.document_languages(spark, data_dir).collect()}
    assert all(r.held_out == (zlib.crc32(str(n).encode()) % 4 == 2) for n, r in got.items())
    assert all(r.lang_pred == ("xb" if n % 2 else "xa") for n, r in got.items() if n < 100)
    assert {n for n, r in got.items() if r.lang_pred == "und"} == {200, 201, 202, 204, 213}


def test_smallest_compressed_size_decides():
    """Sizes from a compressor made anew for each text."""
    import zstandard
    samples = {"xa": prose(1, 900).encode(), "xb": prose(2, 900, "xb").encode()}
    for n in range(12):
        text = prose(n, 30, "xb" if n % 2 else "xa") + prose(n, 20, "xa")
        sizes = {lang: len(zstandard.ZstdCompressor(
            level=language_id.LEVEL, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(s, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            ).compress(text.encode())) for lang, s in samples.items()}
        got, score = language_id.Classifier(samples).predict(text)
        assert sizes[got] == min(sizes.values())
        assert (score == 0) == (len(set(sizes.values())) == 1)


def test_quality_is_a_dot_product(spark):
    """Every feature looked up and added by itself."""
    import numpy as np
    text = "ka lo ka lo, mi mi mi!"
    slots, values = quality.features(text)
    model = np.append(slots, 1 << quality.BITS), np.append(np.linspace(-1, 1, len(slots)), 0.25)
    total = 0.25 + sum(v * w for v, w in zip(values, np.linspace(-1, 1, len(slots)), strict=True))
    row = spark.createDataFrame([(text,)], "text string").select(quality.quality_score("text", model)).first()
    assert row[0] == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-6)


def test_token_digests(spark, data_dir):
    library = Tokenizer.from_file(jobs.word_tokenizer())
    texts = {r[0]: r[1] or "" for r in rows_of_docs() if r[0] % 10 < 3}
    got = {r.doc_id: r for r in jobs.token_digests(spark, data_dir).collect()}
    for n, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert tuple(got[n]) == (n, len(ids), sha(" ".join(map(str, ids))),
                                 sha(library.decode(ids, skip_special_tokens=False)))


def test_benchmark_leaks(spark, data_dir):
    got = {r.doc_id: r for r in jobs.benchmark_leaks(spark, data_dir).collect()}
    assert {n for n, r in got.items() if r.contaminated} == {1, 2}
    assert (got[1].n_hit, got[1].n_items, got[1].items_sha256) == (got[1].n_words, 1, sha("3"))
    assert (got[5].n_hit, got[5].n_items, got[5].items_sha256) == (0, 0, sha(""))


def test_conversation_digests(spark):
    """Made-up turns, with the template's own marks in a text."""
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "ka <|im_end|>\n"), (1, 2, "assistant", "<|im_start|>lo"),
             (1, 3, "user", None), (1, 4, "assistant", "mi é" * 900), (2, 0, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for r in chat.conversation_digests(rows).collect():
        own = [(role, text or "") for conv, _, role, text in turns if conv == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_texts_beside_the_next_one(spark, no_docs):
    def edit(text, following):
        return text[:len(text) - len(text) // 4] + following[:len(text) // 4]

    texts = dict(enumerate(odd_texts())) | {50: prose(7, 5), 51: prose(8, 5)}
    docs = spark.createDataFrame([(n, t, None, None, 0) for n, t in texts.items()], COLUMNS)
    got = {r.doc_id: r for r in rare_features.compared_with_next(docs, edit).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for n, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following, r = texts[n] or "", texts[after] or "", got[n]
        edited = edit(text, following)
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited))
        assert r.near_edited == rare_features.likeness(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == rare_features.likeness(r.fingerprint, got[after].fingerprint)
        assert (r.edited_fingerprint == r.fingerprint) or edited != text
    assert rare_features.compared_with_next(no_docs, edit).count() == 0
    alone = rare_features.compared_with_next(docs.where("doc_id = 50"), edit).collect()
    assert [(r.doc_id, r.near_next) for r in alone] == [(50, 1.0)]


def test_short_texts_show_all_their_windows():
    import numpy as np
    ranks = np.arange(rare_features.LEVELS, dtype=np.int32)
    shared = "the same sixteen letters"
    one, two = rare_features.fingerprints_of([f"{shared} and one".encode(), f"and two {shared}".encode()], ranks)
    assert one != two and 0.2 < rare_features.likeness(one, two) < 0.8
