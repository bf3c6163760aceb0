"""The cleaning pipeline, stage by stage and as a whole."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import COLUMNS, odd_texts, prose

OTHER_COLUMNS = {"score": "1", "verdict": "'x'", "key": "2", "print": "3", "line": "4"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Made-up documents with copies, repeated rows and odd texts, and labels for half of them."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, prose(3000 + n, 90, "xb" if n % 2 else "xa"), "xb" if n % 2 else "xa", "s", 1) for n in range(60)]
    rows = [(n, " ".join("### " + w for w in t.split()) if n % 6 == 0 else t, lang, s, c) for n, t, lang, s, c in rows]
    rows += [(100 + n, rows[n][1], rows[n][2], "copy", 1) for n in range(1, 6)]
    rows += [(200 + n, t, None, None, None) for n, t in enumerate(odd_texts())] + [rows[1], (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", *(f"{v} AS {k}" for k, v in OTHER_COLUMNS.items()))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n % 6 != 0), 0) for n in range(60)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_bears_odd_rows_and_no_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns, name
        clean = {r.doc_id for r in kept.where("doc_id < 60 AND doc_id % 6 <> 0").collect()}
        assert clean == {n for n in range(60) if n % 6}, name
        assert stage(spark, docs.limit(0), data_dir).count() == 0, name


def test_a_corpus_without_languages_stays(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        *(f"CAST(NULL AS STRING) AS {c}" if c == "lang" else c for c in
          spark.read.parquet(f"{data_dir}/documents.parquet").columns))
    assert corpus_pipeline.known_language(spark, docs, data_dir).count() == docs.count()


def test_a_stopped_run_goes_on_with_its_complete_stages(spark, data_dir, tmp_path, monkeypatch):
    calls = []

    def counted(name, stage, fails=False):
        def run(*arguments):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*arguments)
        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, n == "line dedup") for n, s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "run"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s) for n, s in stages])
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path / "run"))
    assert calls == [n for n, _ in stages[:3]] + [n for n, _ in stages[2:]]
    packed = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert {n for n in range(60) if n % 6} <= packed
    assert not packed & (set(range(0, 60, 6)) | {200, 201, 202, 204})
    # Line dedup leaves nothing of the copies, so they are alike and one of them stays.
    assert len(packed & set(range(101, 106))) == 1
