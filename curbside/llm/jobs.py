"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads ``documents``, ``labels`` or
``conversations`` as a whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (bpe, chat, clustering, decontamination, divergence, exact_dedup,
                          language_id, line_chunks, packing, quality, simhash, toxicity)
from curbside.llm.common import in_learning_part, text_of
from curbside.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def word_tokenizer() -> str:
    """The word-end tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document.

    A third of the documents, by a hash of their id, is held out from learning.
    """
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    learning = in_learning_part("doc_id", 3, 1)
    field = toxicity.fit(docs, labels.where(learning))
    return docs.select("doc_id", (~learning).alias("held_out"),
                       toxicity.toxicity("text", field).alias("found")).select(
        "doc_id", "held_out", "found.score",
        F.when(F.col("found.score") >= 0.7, 1).otherwise(0).alias("predicted"), "found.spans")


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every conversation, read back from its formatted windows."""
    return chat.conversation_digests(read_table(spark, data_dir, "conversations"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    return packing.packed_pieces(read_table(spark, data_dir, "documents"), word_tokenizer())


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_of("text").alias("text"))
    path = word_tokenizer()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe.codec(path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = codec.encode(text.as_py()).tolist()
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the chunks of lines that an earlier document has."""
    return line_chunks.without_repeated_chunks(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by a hash of their id, is held out from learning.
    """
    docs = read_table(spark, data_dir, "documents")
    learning = in_learning_part("doc_id", 4, 2)
    samples = language_id.language_samples(docs.where(learning))
    return docs.select("doc_id", (~learning).alias("held_out"),
                       language_id.predicted_language("text", samples).alias("p")).select(
        "doc_id", "held_out", "p.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document.

    A fifth of the documents, by a hash of their id, is held out from learning.
    """
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    learning = in_learning_part("doc_id", 5, 0)
    model = quality.fit(docs, labels.where(learning))
    return docs.select("doc_id", (~learning).alias("held_out"),
                       quality.quality_score("text", model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia and a digest of the cluster's centroid."""
    rows = clustering.clustered(read_table(spark, data_dir, "embeddings"))
    digest = clustering.centroid_digest(F.col("centroid"))
    return rows.withColumn("centroid_sha256", digest).drop("centroid")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie inside passages of benchmark items, and of which."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.benchmark_passages(docs, items)
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, run: n + run["length"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
                        "passages")
