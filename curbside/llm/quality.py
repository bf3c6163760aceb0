"""Text quality by logistic regression over hashed word n-grams.

Words and runs of punctuation are hashed, alone and in pairs, into a fixed
number of weights.  A word that repeats the one before it becomes a repeat
mark, so stuttering text looks alike whatever it repeats.  The weights are
learned with follow-the-regularised-leader updates, which keep those of rare
features at exactly zero.  A text's score is the sigmoid of a sparse dot
product, with counts scaled by the text's length.

NULL and empty texts have no feature and get the score of the bias alone.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from curbside.llm.common import sample_rows, text_of

BITS = 20
# The classifier is fitted on at most this many labelled documents.
SAMPLE_DOCS = 8_000
EPOCHS = 5
TOKEN = re.compile(r"\w+|[^\w\s]+")


def _word_hashes(words: list[str]) -> np.ndarray:
    """A 63-bit hash of each word; hashing is about as fast as looking words up, and remembers none."""
    return (np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64) >> 1).view(np.int64)


REPEAT = _word_hashes(["\0repeat"])[0]


def slots_of(text: str) -> tuple[np.ndarray, float]:
    """Slots of a text's words and word pairs, repeats included, and the weight of each."""
    words = _word_hashes(TOKEN.findall(text.lower()))
    if not len(words):
        return words, 0.0
    words[1:][words[1:] == words[:-1]] = REPEAT
    pairs = (words[:-1] * 31 + words[1:]) * 0x9E3779B97F4A7C1  # wraps around
    slots = np.concatenate([words, pairs]) >> (63 - BITS) & ((1 << BITS) - 1)
    return slots, 1 / np.sqrt(len(words))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Different slots of a text, and their scaled counts."""
    slots, scale = slots_of(text)
    slots, counts = np.unique(slots, return_counts=True)
    return slots, counts * scale


class FollowTheLeader:
    """Logistic regression with per-weight learning rates and L1/L2 regularisation."""

    def __init__(self, rate: float = 0.3, smooth: float = 1.0, l1: float = 0.05, l2: float = 0.5):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z = np.zeros((1 << BITS) + 1)  # the last slot is the bias
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        slots, values = np.append(slots, 1 << BITS), np.append(values, 1.0)
        w = self.weights(slots)
        gradient = (sigmoid(w @ values) - label) * values
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate * w
        self.n[slots] = n + gradient**2


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", most: int = SAMPLE_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights as slots and values, from up to ``most`` labelled documents.

    Labels other than 0 and 1, and NULL, are ignored.  Without labels there are
    no weights, and every text scores one half.
    """
    chosen = sample_rows(
        labels.where(F.col(label_column).isin(0, 1))
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")),
        "id", most)

    @pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        """Slots, then scaled counts, as 32-bit numbers: the driver holds all of them at once."""
        return pd.Series([s.astype(np.int32).tobytes() + c.astype(np.float32).tobytes()
                          for s, c in map(features, texts)], dtype=object)

    rows = sorted(docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
                  .join(F.broadcast(chosen), "id")
                  .select(F.xxhash64("id").alias("order"), "label", hashed("text").alias("f"))
                  .collect())
    model = FollowTheLeader()
    for _ in range(EPOCHS):
        for _, label, f in rows:
            half = len(f) // 2
            model.learn(np.frombuffer(f[:half], np.int32), np.frombuffer(f[half:], np.float32), label)
    weights = model.weights(slice(None))
    used = np.flatnonzero(weights)
    return used, weights[used]


def quality_score(text: str, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Probability from 0 to 1 that a text is good."""
    shared = model[0].astype(np.int32), model[1].astype(np.float32)

    @pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        weights = np.zeros((1 << BITS) + 1)
        weights[shared[0]] = shared[1]

        def score(text: str) -> float:
            slots, scale = slots_of(text)
            return sigmoid(weights[slots].sum() * scale + weights[-1])

        return pd.Series([score(t) for t in texts], dtype="float64")

    return of(text_of(text))
