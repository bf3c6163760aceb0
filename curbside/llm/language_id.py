"""Language identification by compression.

For each language a zstandard dictionary of raw text is taken from documents
known to be in it.  A text is compressed with every dictionary; the language
whose dictionary makes it smallest is the prediction.  When the runner-up is
almost as small, the margin is narrow and the text can be rejected.

Texts are compressed whole, in lower case and in pieces of a few kilobytes: within one piece a
text cannot learn much from itself, so the dictionary keeps deciding.

A NULL text or one without any letter (digits, fractions and numerals are none) is ``und`` with score 0.  With no labelled
document at all, every text is.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.functions import pandas_udf

UNDETERMINED = "und"
# A language is learned from at most this many of its documents and bytes; no document gives more
# characters than that either.
SAMPLE_DOCS = 200
DICTIONARY_BYTES = 110_000
PIECE_BYTES = 4_096
# At this level zstandard also finds the short matches that tell languages apart.
LEVEL = 6
# A margin of this share of the runner-up's size gives a score of one half.
NARROW_MARGIN = 0.01


def language_samples(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     lang_column: str = "lang", most: int = SAMPLE_DOCS,
                     size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Raw text of each language, from up to ``most`` documents chosen by a hash of their id.

    Equal texts count once.  No more than ``most`` texts for each language reach
    the driver, each cut to ``size`` characters.
    """
    order = F.row_number().over(Window.partitionBy("lang").orderBy("rank", "id"))
    chosen = (docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
              .select(F.col(lang_column).alias("lang"), F.col(id_column).alias("id"),
                      F.xxhash64(id_column).alias("rank"))
              .withColumn("n", order).where(F.col("n") <= most).select("lang", "id"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"),
                        F.substring(text_column, 1, size).alias("text"))
    found: dict[str, dict[str, None]] = defaultdict(dict)
    for row in texts.join(F.broadcast(chosen), ["id", "lang"]).orderBy("lang", "id").collect():
        found[row["lang"]][row["text"].lower()] = None
    samples = {}
    for lang, own in found.items():
        share = max(1, size // len(own))
        # Every document gives an equal share first, long ones then fill the rest.
        parts = [t.encode() for t in own]
        samples[lang] = b"\n".join([p[share:] for p in parts] + [p[:share] for p in parts])[-size:]
    return {lang: s for lang, s in samples.items() if s.strip()}


class Classifier:
    """Predicts the language of texts from raw samples of each language."""

    def __init__(self, samples: dict[str, bytes], narrow_margin: float = NARROW_MARGIN):
        self.narrow_margin = narrow_margin
        self.compressors = {}
        for lang, sample in sorted(samples.items()):
            learned = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            learned.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=learned, write_content_size=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; one half means a narrow margin."""
        if text is None or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        raw = text.lower().encode()
        pieces = [raw[k:k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang)
                       for lang, c in self.compressors.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        (best, lang), (second, _) = sizes[:2]
        return lang, 1.0 - 0.5 ** ((second - best) / second / self.narrow_margin)


def predicted_language(text: str, samples: dict[str, bytes]) -> Column:
    """Struct ``lang_pred, score`` for a text column."""
    @pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        classifier = Classifier(samples)
        return pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang_pred", "score"])

    return of(F.col(text).cast("string"))
