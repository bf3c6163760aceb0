"""Cleaning a corpus and packing it for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import language_id, line_chunks, packing, quality, simhash
from curbside.llm.common import fresh_name, text_of
from curbside.llm.jobs import word_tokenizer
from curbside.runtime import new_run_dir
from curbside.sources.tables import read_table
from curbside.streaming.sinks import BatchFolders

# The scores that decide: below the first a language is uncertain, below the second a text is junk.
LEAST_LANGUAGE_SCORE = 0.5
LEAST_QUALITY_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters or whose language is uncertain.

    All stay if no document says its language, since then there is nothing to learn from.
    """
    verdict = fresh_name(docs.columns, "verdict")
    samples = language_id.language_samples(docs)
    if not samples:
        return docs
    return (docs.withColumn(verdict, language_id.predicted_language("text", samples))
            .where(F.col(f"{verdict}.score") >= LEAST_LANGUAGE_SCORE).drop(verdict))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that read like those labelled as bad."""
    score = fresh_name(docs.columns, "score")
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return (docs.withColumn(score, quality.quality_score("text", model))
            .where(F.col(score) >= LEAST_QUALITY_SCORE).drop(score))


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that an earlier document has; ``n_chars`` follows the text."""
    kept = line_chunks.without_repeated_chunks(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        kept = kept.withColumn("n_chars", F.char_length("text").cast(kind))
    return kept


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows are told apart by id and text, since ids may be missing or repeat.
    """
    key = fresh_name(docs.columns, "key")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                          F.unhex(F.sha2(text_of("text"), 256)).alias("digest")))
    groups = simhash.near_duplicate_groups(keyed, key)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences."""
    return packing.packed_pieces(docs, word_tokenizer())


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_passages),
    ("near dedup", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Applies the stages to ``documents``, each one's result written to the shared folder.

    Stages that an earlier run has completed in ``folder`` are taken from there.
    """
    docs = read_table(spark, data_dir, "documents")
    results = BatchFolders(folder or new_run_dir(spark, "corpus"), "stage")
    for n, (_, stage) in enumerate(STAGES):
        if results.committed(spark, n) is None:
            stage(spark, docs, data_dir).write.parquet(results.new_attempt(n))
        docs = spark.read.parquet(results.committed(spark, n))
    return docs
