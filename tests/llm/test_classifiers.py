"""Language, quality and toxicity on made-up texts, by accuracy on held-out ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.llm import language_id, quality, toxicity
from tests.llm.conftest import odd_texts, prose

BAD_WORDS = ["zorgle", "blatzig"]  # invented insults


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: odd ids in one language, every third junk, every fifth toxic."""
    rows = []
    for n in range(160):
        words = prose(1000 + n, 80, "xb" if n % 2 else "xa").split(" ")
        if n % 3 == 0:
            words = [w + " ###" for w in words]
        if n % 5 == 0:
            words[10::20] = [BAD_WORDS[n // 5 % 2]] * len(words[10::20])
        rows.append((n, " ".join(words), "xb" if n % 2 else "xa", int(n % 3 != 0), int(n % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def held_out(corpus):
    return corpus.where("doc_id >= 100"), corpus.where("doc_id < 100")


def test_language(corpus, odd_docs, no_docs):
    new, known = held_out(corpus)
    samples = language_id.language_samples(known)
    got = new.select("lang", language_id.predicted_language("text", samples).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0.5 < r.p.score <= 1 for r in got)
    odd = odd_docs.select("text", language_id.predicted_language("text", samples).alias("p")).collect()
    assert {r.text for r in odd if r.p.lang_pred == "und"} == {None, "", " \n\t", "1 2 3", "!" * 300}
    assert language_id.language_samples(no_docs) == {}
    none = new.select(language_id.predicted_language("text", {}).alias("p")).first()
    assert tuple(none.p) == ("und", 0.0)


def test_quality(corpus, odd_docs, no_docs):
    new, known = held_out(corpus)
    model = quality.fit(known.select("doc_id", "text"), known.select("doc_id", "quality"))
    got = new.select("quality", quality.quality_score("text", model).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.quality for r in got) / len(got) > 0.95
    odd = [r.s for r in odd_docs.select(quality.quality_score("text", model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[1]
    unfitted = quality.fit(no_docs, known.select("doc_id", "quality"))
    assert new.select(quality.quality_score("text", unfitted).alias("s")).distinct().collect()[0].s == 0.5


def test_toxicity(corpus, odd_docs, no_docs):
    new, known = held_out(corpus)
    field = toxicity.fit(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    got = new.select("text", "toxic", toxicity.toxicity("text", field).alias("t")).collect()
    assert all((r.t.score >= 0.7) == r.toxic for r in got)
    for r in got:
        assert {r.text[s.start:s.end] for s in r.t.spans} <= set(BAD_WORDS)
        assert len(r.t.spans) == sum(r.text.split(" ").count(w) for w in BAD_WORDS)
    odd = odd_docs.select(toxicity.toxicity("text", field).alias("t")).collect()
    assert all(0 <= r.t.score < 0.7 and not r.t.spans for r in odd)
    unfitted = toxicity.fit(no_docs, known.select("doc_id", "toxic"))
    assert new.select(toxicity.toxicity("text", unfitted).alias("t")).first().t.score == 0


def test_marginals_match_enumeration():
    """All taggings of a short run, weighed one by one."""
    from itertools import product

    import numpy as np
    weights, moves = np.array([-1.0, 2.0, 0.5]), np.array([[0.3, -0.4], [-0.2, 0.6]])
    run = np.array([[0, 1, 2, 0, 1]])
    total, toxic = 0.0, np.zeros(5)
    for tags in product((0, 1), repeat=5):
        weight = np.exp(sum(moves[a, b] for a, b in zip((0, *tags), tags, strict=False))
                        + sum(weights[w] for w, t in zip(run[0], tags, strict=True) if t))
        total += weight
        toxic += weight * np.array(tags)
    assert np.allclose(toxicity.marginals(run, weights, moves)[0], toxic / total)


def test_probabilities_do_not_depend_on_where_a_run_ends():
    """One pass over each whole text, however it lies in the runs, gives the same."""
    import numpy as np
    weights = np.add.outer([-1.0, 2.0, 0.5], [0.0, 0.7, 0.4, 1.3]).ravel()
    moves = np.array([[1.5, -2.0], [-1.0, 2.5]])
    numbers = toxicity.Numbers({"bad": 1, "worse": 2})
    rng = np.random.default_rng(3)
    said = np.array(["ka", "bad", "worse"])
    texts = [" ".join(said[rng.choice(3, n, p=[0.8, 0.1, 0.1])]) for n in (0, 1, 63, 64, 65, 130, 700, 5)]
    got = toxicity.word_marginals(texts, numbers, weights, moves)
    for text, words in zip(texts, got, strict=True):
        own = [0, *(numbers[w] for w in text.split()), 0]
        whole = np.array([[4 * n + (before > 0) + 2 * (after > 0)
                           for before, n, after in zip(own, own[1:], own[2:], strict=False)]], np.int32)
        assert np.allclose(words, toxicity.marginals(whole, weights, moves)[0])


def test_neighbours_decide_on_a_word():
    """A made-up word that is clean alone is toxic between two toxic ones, also in new texts."""
    bad, plain = ["zorgle", "quivvex"], prose(11, 4_000).split()
    texts = []
    for n in range(60):
        own = plain[n * 60:n * 60 + 60]
        texts.append((" ".join(own), 0))
        texts.append((" ".join([*own[:30], bad[0], own[n % 30], bad[1], *own[30:]]), 1))
    field = toxicity.learned_field(texts)
    assert set(field.evidence) == set(bad)
    text = f"ka lo zorgle mitur quivvex ven mitur {' '.join(plain[-40:])}"
    (score, spans), (clean, none) = toxicity.tagged([text, "ka mitur ven"], field)
    assert [text[a:b] for a, b in spans] == ["zorgle", "mitur", "quivvex"]
    assert score > 0.7 > clean and not none


def test_numerals_and_fractions_are_no_letters():
    classifier = language_id.Classifier({"xa": prose(1, 300).encode(), "xb": prose(2, 300, "xb").encode()})
    for text in ("\u00bd \u00b2 \u2460 \u2167", "12 _ 3", "\u0663"):
        assert classifier.predict(text) == ("und", 0.0)
    assert classifier.predict("\u00bd ka lo")[0] != "und"


def test_extra_columns_do_not_matter(corpus):
    clashing = corpus.withColumns({n: F.lit("x") for n in ("id", "label", "rank", "n")})
    assert language_id.language_samples(clashing).keys() == {"xa", "xb"}
    assert len(quality.fit(clashing, corpus)[0]) and len(odd_texts())
