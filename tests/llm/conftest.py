"""Small made-up documents with the oddities every corpus operator must bear."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = {"xa": ["ka", "lo", "mi", "tur", "ven"], "xb": ["shu", "grit", "bel", "oq", "wyn"]}


def prose(seed: int, words: int, lang: str = "xa") -> str:
    """Invented words of an invented language, in lines of sentences."""
    rng = random.Random(seed)
    said = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + (".\n" if n % 13 == 12 else ". " if n % 7 == 6 else " ")
                   for n, w in enumerate(said)).strip()


def odd_texts() -> list[str | None]:
    long = prose(1, 20_000)
    return [None, "", " \n\t", "a", "1 2 3", prose(2, 60), prose(2, 60), prose(3, 60, "xb"),
            prose(2, 60) + " ka", long, long, "é ß Σ <|im_end|> \\ <\\|x", "x" * 50_000, "!" * 300]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(n, t, "xb" if n == 7 else None if n == 3 else "xa", None, None if t is None else len(t))
            for n, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[5]], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
