"""Byte-pair encoding and decoding with a public tokenizer file.

Reads a ``tokenizers`` JSON file of the kind with word ends: text is composed
(NFC), lower-cased and cut into words, digits and runs of other characters, and
each piece is merged from its bytes up.

The ranks of adjacent pairs are the leaves of a segment tree whose root names
the leftmost pair of lowest rank.  A merge changes at most three leaves, so a
piece of n bytes takes n log n steps, however long it is.  Pieces are
remembered, within a bound, since most words of a corpus recur.

NULL counts as an empty text, which has no tokens.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from curbside.llm.common import Remembered, text_of

# How the file cuts text into pieces. White space separates and is dropped.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r\x85\p{Z}\p{L}\p{N}]+")
FAN = 16  # children of a segment tree's node


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Codec:
    """Encodes and decodes as the given tokenizer file says."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"]
        merges = spec["model"]["merges"]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [vocabulary[a + b] for a, b in merges]
        letters = byte_letters()
        self.inner = [vocabulary[c] for c in letters]
        self.last = [vocabulary[c + self.end] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.pieces = Remembered(self.merged)
        self.blankless = Remembered(self._blankless_ids)

    def merged(self, piece: str) -> bytes:
        """Token ids of one piece, as 32-bit numbers end to end.

        The leftmost lowest-ranked pair is merged until none is left.
        """
        raw = piece.encode()
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        none = len(self.made)
        leaves = [self.ranks.get(pair, none) for pair in pairwise(ids)]
        merge = self._merge_few if len(leaves) <= FAN else self._merge_many
        return array("I", merge(ids, leaves)).tobytes()

    def _merge_few(self, ids: list[int], leaves: list[int]) -> list[int]:
        """Merging where the tree is one node over all leaves."""
        rank_of, none = self.ranks.get, len(self.made)
        while leaves and (rank := min(leaves)) < none:
            i = leaves.index(rank)
            new = ids[i] = self.made[rank]
            del ids[i + 1], leaves[i]
            if i:
                leaves[i - 1] = rank_of((ids[i - 1], new), none)
            if i < len(leaves):
                leaves[i] = rank_of((new, ids[i + 1]), none)
        return ids

    def _merge_many(self, ids: list[int], leaves: list[int]) -> list[int]:
        """Merging with a tree of several levels; leaf i is the pair that starts at i."""
        rank_of, none, n = self.ranks.get, len(self.made), len(ids)
        tree = [leaves]
        while len(tree[-1]) > 1:
            tree.append([min(tree[-1][k:k + FAN]) for k in range(0, len(tree[-1]), FAN)])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (rank := tree[-1][0]) < none:
            i = 0
            for level in reversed(tree[:-1]):  # down to the leftmost leaf of that rank
                i = level.index(rank, i * FAN)
            gone, first = after[i], before[i]
            follower = after[i] = after[gone]
            ids[i] = self.made[rank]
            changed = {i: none}
            if gone < n - 1:
                changed[gone] = none
            if follower < n:
                before[follower] = i
                changed[i] = rank_of((ids[i], ids[follower]), none)
            if first >= 0:
                changed[first] = rank_of((ids[first], ids[i]), none)
            for leaf, value in changed.items():
                leaves[leaf] = value
            nodes = {leaf // FAN for leaf in changed}
            for below, above in pairwise(tree):
                for node in nodes:
                    above[node] = min(below[node * FAN:node * FAN + FAN])
                nodes = {node // FAN for node in nodes}
        found, i = [], 0
        while i < n:
            found.append(ids[i])
            i = after[i]
        return found

    def _blankless_ids(self, text: str) -> bytes:
        """Token ids of text without blanks."""
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def _plain_ids(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # str.lower gives a sigma at a word's end another form; letter by letter it doesn't.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return b"".join(map(self.blankless.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> np.ndarray:
        """Token ids; the strings of special tokens in the text are those tokens."""
        parts, start = [], 0
        if any(token in text for token in self.special):
            for found in self.specials.finditer(text):
                parts += [self._plain_ids(text[start:found.start()]),
                          array("I", [self.special[found[0]]]).tobytes()]
                start = found.end()
        parts.append(self._plain_ids(text[start:]))
        return np.frombuffer(b"".join(parts), np.uint32)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens as the vocabulary writes them, with a space between."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a file, loaded once in each Python process."""
    return Codec(path)


def token_ids(text: str, path: str) -> Column:
    """Token ids of a text column, by the tokenizer file at ``path`` on every executor."""
    @pandas_udf("array<int>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(codec(path).encode)

    return of(text_of(text))


def decoded_text(ids: Column, path: str) -> Column:
    """The text that token ids stand for; ids outside the vocabulary are an error."""
    @pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: None if row is None else codec(path).decode(row.tolist()))

    return of(ids)
