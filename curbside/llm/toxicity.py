"""Toxic spans and document scores by a linear-chain conditional random field.

Words are labelled from labelled documents: a word or stem is toxic evidence if
it occurs in toxic documents far more often than chance allows.  The field learns
from the sentences around such words how strongly each one speaks for a toxic
span, how much such words on either side do, and how spans begin and end.  A word between two
of them belongs to their span, so words that are no evidence themselves can be toxic too.  Forward and backward passes give every word
its probability of being toxic, and the words above one half are the offending
spans.  The document's score is learned from how many words are expected to be
toxic and how densely they stand, since a stray one occurs in clean text too.

Texts are scored whole, in runs of a fixed number of words that hand their messages on,
so a word's probability doesn't depend on where a run ends.  NULL, empty and
wordless texts score as those without toxic words.  Without labels of both kinds
to learn from, every text scores 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from curbside.llm.common import Remembered, sample_rows, text_of

# The field is fitted on at most this many documents with either label, and on so many
# characters of each.
SAMPLE_DOCS = 1_500
SAMPLE_CHARS = 50_000
# Beginnings of words that can be evidence, in letters.
SHORTEST_STEM, LONGEST_STEM = 3, 9
RUN_WORDS = 64
RUNS_AT_ONCE = 8_192
STEPS = 150
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Field:
    """``evidence``: number of each telling word or stem; ``weights``: log-odds of being toxic
    by what ``word_runs`` makes of a word; ``moves``: scores of going from state to state;
    ``summary``: what a document's features and a constant add to its log-odds."""

    evidence: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    summary: np.ndarray


def stems(word: str) -> list[str]:
    """The word, and every shorter beginning of it with a mark that more follows."""
    return [word, *(word[:k] + "-" for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1)))]


def surprise(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of being in ``bad`` toxic and ``good`` clean documents by chance;
    0 where that is not clearly more often toxic than the ``share`` of toxic documents."""
    rate = bad / np.maximum(bad + good, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (np.where(bad > 0, bad * np.log(rate / share), 0)
                 + np.where(good > 0, good * np.log((1 - rate) / (1 - share)), 0))
    return np.where(rate < (1 + share) / 2, 0, ratio)


def toxic_evidence(texts: Iterable[tuple[str, int]]) -> list[str]:
    """Words and stems that occur in toxic documents more often than chance explains.

    The strongest come first and must do better than the luckiest of all
    candidates would.  A stem counts only for what its stronger words leave.
    """
    numbers: dict[str, int] = {}
    toxic_docs, clean, n_clean = [], Counter(), 0
    for text, toxic in sorted(dict(texts).items(), key=lambda t: -t[1]):
        units = set(chain.from_iterable(map(stems, set(WORD.findall(text.lower())))))
        if toxic:
            toxic_docs.append(np.fromiter((numbers.setdefault(u, len(numbers)) for u in units),
                                          np.int64, len(units)))
        else:
            n_clean += 1
            clean.update(numbers[u] for u in units if u in numbers)
    if not toxic_docs or not n_clean:
        return []
    good = np.zeros(len(numbers))
    good[list(clean.keys())] = list(clean.values())
    bad = np.bincount(np.concatenate(toxic_docs), minlength=len(numbers))
    share = len(toxic_docs) / (len(toxic_docs) + n_clean)
    luck = np.log(np.count_nonzero(bad + good > 1) + 1)
    strength = surprise(bad, good, share)
    names = list(numbers)
    candidates = sorted(np.flatnonzero(strength > luck).tolist(),
                        key=lambda u: (-strength[u], names[u].endswith("-"), -len(names[u]), names[u]))
    docs_of = {u: set() for u in candidates}
    for n, units in enumerate(toxic_docs):
        for u in units[strength[units] > luck].tolist():
            docs_of[u].add(n)
    found: list[int] = []
    for u in candidates:
        name = names[u]
        if any(names[f] in stems(name.rstrip("-")) for f in found):
            continue
        parts = [f for f in found if name.endswith("-") and names[f].startswith(name[:-1])]
        left = len(docs_of[u].difference(*(docs_of[f] for f in parts)))
        if surprise(np.array(left), np.array(max(0, good[u] - sum(good[parts]))), share) > luck:
            found.append(u)
    return [names[u] for u in found]


class Numbers(Remembered):
    """Number of each word's strongest evidence, in any case; 0 for words without."""

    def __init__(self, evidence: dict[str, int]):
        super().__init__(lambda word: min((evidence[s] for s in stems(word.lower()) if s in evidence),
                                          default=0))


def beside_evidence(numbers: np.ndarray) -> np.ndarray:
    """Four times each word's number, plus 1 if evidence stands before it and 2 if after it."""
    is_evidence = np.concatenate([[0], numbers > 0, [0]]).astype(np.int32)
    return 4 * numbers + is_evidence[:-2] + 2 * is_evidence[2:]


def word_runs(text: str, numbers: Numbers, filler: int = 0) -> np.ndarray:
    """A text's words as ``beside_evidence`` has them, in rows of equal length filled up with ``filler``."""
    words = WORD.findall(text)
    rows = -(-len(words) // RUN_WORDS)
    runs = np.full(rows * RUN_WORDS, filler, np.int32)
    runs[:len(words)] = beside_evidence(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    return runs.reshape(rows, RUN_WORDS)


def passes(runs: np.ndarray, weights: np.ndarray, moves: np.ndarray,
           before: np.ndarray | None = None, after: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Forward and backward messages of each run and the word scores, by place, run and state.

    ``before`` and ``after`` are the messages that reach the runs from their neighbours.
    Without them runs begin outside a span and nothing follows.  Places numbered -1 pass
    messages on as they are.
    """
    step = np.exp(moves)
    filled = runs.T[:, :, None] < 0
    scores = np.ones((runs.shape[1], runs.shape[0], 2))
    scores[:, :, 1] = np.exp(weights)[runs.T]
    some_filled = filled.any(axis=(1, 2))
    forward, backward = np.empty_like(scores), np.empty_like(scores)
    message = np.broadcast_to([1.0, 0.0], scores.shape[1:]) if before is None else before
    for k in range(len(scores)):
        moved = message @ step * scores[k]
        moved /= moved.sum(axis=1, keepdims=True)
        message = np.where(filled[k], message, moved) if some_filled[k] else moved
        forward[k] = message
    message = np.ones(scores.shape[1:]) if after is None else after
    for k in range(len(scores) - 1, -1, -1):
        backward[k] = message
        moved = (message * scores[k]) @ step.T
        moved /= moved.sum(axis=1, keepdims=True)
        message = np.where(filled[k], message, moved) if some_filled[k] else moved
    return forward, backward, scores


def marginals(runs: np.ndarray, weights: np.ndarray, moves: np.ndarray,
              before: np.ndarray | None = None, after: np.ndarray | None = None) -> np.ndarray:
    """Each word's probability of being toxic, in the shape of ``runs``."""
    forward, backward, _ = passes(runs, weights, moves, before, after)
    both = forward * backward
    return (both[:, :, 1] / both.sum(axis=2)).T


def neighbour_messages(runs: np.ndarray, first: np.ndarray, weights: np.ndarray,
                       moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The messages that reach each run from the runs before and after it in its text.

    ``first`` marks the runs that begin a text.  What a run makes of any message follows
    from what it makes of two, so the runs of a text are gone through once each way.
    """
    before, after = np.tile([1.0, 0.0], (len(runs), 1)), np.ones((len(runs), 2))
    inner = np.flatnonzero(~first)      # runs that follow one of the same text
    if not len(inner):
        return before, after
    through = np.empty((len(runs), 2, 2))
    through[:] = np.eye(2)
    step = np.exp(moves)
    joined = np.union1d(inner, inner - 1)
    product, score = through[joined], np.exp(weights)
    for numbers in runs[joined].T:
        by_word = np.stack([np.ones(len(joined)), score[numbers]], axis=1)
        moved = product @ step * by_word[:, None, :]
        moved /= moved.sum(axis=(1, 2), keepdims=True)
        product = np.where(numbers[:, None, None] < 0, product, moved)
    through[joined] = product
    for k in inner.tolist():
        message = before[k - 1] @ through[k - 1]
        before[k] = message / message.sum()
    for k in inner[::-1].tolist():
        message = through[k] @ after[k]
        after[k - 1] = message / message.sum()
    return before, after


def word_marginals(texts: list[str], numbers: Numbers, weights: np.ndarray,
                   moves: np.ndarray) -> list[np.ndarray]:
    """For each text, its words' probabilities of being toxic."""
    runs = [word_runs(t, numbers, -1) for t in texts]
    flat = np.concatenate([np.zeros((0, RUN_WORDS), np.int32), *runs])
    ends = np.cumsum([len(r) for r in runs], dtype=np.int64)
    first = np.zeros(len(flat) + 1, bool)
    first[np.concatenate([[0], ends])] = True
    before, after = neighbour_messages(flat, first[:-1], weights, moves)
    toxic = np.concatenate([np.zeros((0, RUN_WORDS)), *(
        marginals(flat[k:k + RUNS_AT_ONCE], weights, moves, before[k:k + RUNS_AT_ONCE],
                  after[k:k + RUNS_AT_ONCE]) for k in range(0, len(flat), RUNS_AT_ONCE))])
    return [toxic[end - len(r):end][r >= 0] for end, r in zip(ends, runs, strict=True)]


def summary_features(words: np.ndarray) -> np.ndarray:
    """Expected number of toxic words, their density per hundred, and a constant."""
    expected = words[words >= 0.05].sum()
    return np.array([np.log1p(expected), np.log1p(100 * expected / max(len(words), 1)), 1.0])


def learned_field(texts: list[tuple[str, int]]) -> Field:
    """The field that best explains the word labels of ``(text, toxic)`` documents."""
    if len({toxic for _, toxic in texts}) < 2:
        return Field({}, np.zeros(4), np.zeros((2, 2)), np.zeros(3))
    evidence = {word: n for n, word in enumerate(toxic_evidence(texts), 1)}
    numbers = Numbers(evidence)
    own_weights, side_weights, moves = np.full(len(evidence) + 1, -2.0), np.zeros(4), np.zeros((2, 2))
    runs, labels = [np.zeros((1, RUN_WORDS), np.int32)], [np.zeros((1, RUN_WORDS), np.int64)]
    for text, toxic in texts:
        own = word_runs(text, numbers)
        own = own[own.any(axis=1)]
        runs.append(own)
        labels.append((own >= 3) * toxic)       # evidence itself, or between two such words
    x, y = np.concatenate(runs), np.concatenate(labels)
    before = np.concatenate([np.zeros((len(y), 1), np.int64), y[:, :-1]], axis=1)
    seen_words = np.bincount(x.ravel(), y.ravel(), 4 * len(own_weights))
    seen_moves = np.bincount((before * 2 + y).ravel(), minlength=4).reshape(2, 2)
    learned = (own_weights, side_weights, moves)
    sums = [np.zeros_like(values) for values in learned]
    for _ in range(STEPS if evidence else 0):
        weights = np.add.outer(own_weights, side_weights).ravel()
        forward, backward, scores = passes(x, weights, moves)
        both = forward * backward
        toxic = (both[:, :, 1] / both.sum(axis=2)).T
        previous = np.concatenate([np.broadcast_to([[[1.0, 0.0]]], (1, len(x), 2)), forward[:-1]])
        pairs = (previous[:, :, :, None] * np.exp(moves) * (scores * backward)[:, :, None, :])
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        missing = (seen_words - np.bincount(x.ravel(), toxic.ravel(), len(weights))).reshape(-1, 4)
        # Without neighbours that are evidence, a word's own weight says all.
        gradients = (missing.sum(axis=1), missing.sum(axis=0) * [0, 1, 1, 1],
                     seen_moves - pairs.sum(axis=(0, 1)))
        for values, gradient, total in zip(learned, gradients, sums, strict=True):
            gradient = gradient - 0.01 * values
            total += gradient**2
            values += gradient / np.sqrt(total + 1e-9)
    weights = np.add.outer(own_weights, side_weights).ravel()
    return Field(evidence, weights, moves, summary_weights(
        np.array([summary_features(w) for w in word_marginals([t for t, _ in texts], numbers,
                                                              weights, moves)]),
        np.array([toxic for _, toxic in texts])))


def summary_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a little shrinkage."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (labels - p) - 0.1 * weights
        curve = (features.T * (p * (1 - p))) @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", most: int = SAMPLE_DOCS) -> Field:
    """Fits the field on up to ``most`` documents with either label, chosen by a hash of the id."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    chosen = sample_rows(known.where("label = 1"), "id", most).unionByName(
        sample_rows(known.where("label = 0"), "id", most))
    text = F.substring(text_of(text_column), 1, SAMPLE_CHARS)
    rows = (docs.select(F.col(id_column).alias("id"), text.alias("text"))
            .join(F.broadcast(chosen), "id").orderBy("id").collect())
    return learned_field([(r["text"], int(r["label"])) for r in rows])


def tagged(texts: list[str], field: Field) -> list[tuple[float, list[tuple[int, int]]]]:
    """Score of each text, and start and end of its toxic words in code points."""
    rows = []
    found = word_marginals(texts, Numbers(field.evidence), field.weights, field.moves)
    for text, words in zip(texts, found, strict=True):
        hits = set(np.flatnonzero(words >= 0.5).tolist())
        spans = [m.span() for n, m in enumerate(WORD.finditer(text)) if n in hits] if hits else []
        rows.append((float(1 / (1 + np.exp(-summary_features(words) @ field.summary))), spans))
    return rows


def toxicity(text: str, field: Field) -> Column:
    """Struct ``score, spans`` for a text column; ``spans`` lists start and end offsets."""
    @pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        if not field.summary.any():
            return pd.DataFrame({"score": [0.0] * len(texts), "spans": [[]] * len(texts)})
        rows = tagged(texts.tolist(), field)
        return pd.DataFrame({"score": [score for score, _ in rows],
                             "spans": [[{"start": a, "end": b} for a, b in spans]
                                       for _, spans in rows]})

    return of(text_of(text))
