"""The corpus pipeline: every stage's decision takes effect, also on odd tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, key string"


def prose(seed: int, words: int = 120) -> str:
    return " ".join(f"w{(i * i * 7 + seed * 7919 + i * seed) % 5003}" for i in range(words))


def test_copies_passages_and_leaks(spark, tmp_path):
    item, shared = prose(90, 40), prose(91, 60)
    # made-up texts: a copy, a shared passage and a benchmark item in the midst of prose
    texts = [prose(1), prose(1), f"{prose(2)} {shared} {prose(3)}", f"{prose(4)} {shared} {prose(5)}",
             f"{prose(6)} {item} {prose(7)}", None, "", None]
    rows = [(i if i < 7 else None, t, "en", None, None, "r", None) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    single = corpus_pipeline.drop_near_copies(spark, documents, str(tmp_path))
    assert single.columns == documents.columns
    kept = sorted(r.doc_id for r in single.collect() if r.text)
    assert kept in ([0, 2, 3, 4], [1, 2, 3, 4])
    assert single.count() == 5  # one of the three without words stays

    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, documents.where("doc_id > 1"), str(tmp_path)).collect()}
    assert shared in cut[2].text and shared not in cut[3].text and cut[4].text == texts[4]
    assert cut[3].n_chars == len(cut[3].text)

    clean = corpus_pipeline.drop_benchmark_leaks(spark, documents, str(tmp_path))
    assert clean.columns == documents.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == ["0", "1", "2", "3", "5", "6", "None"]


def test_poor_documents_leave_without_moving_the_others(spark, tmp_path):
    # made-up texts: prose is good, strings of marks are poor
    rows = [(i, None if i == 60 else prose(i) if i % 2 else "#$ %& " * 40, "en", None, i, "r", None) for i in range(61)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_poor_documents(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    good = {r.doc_id: tuple(r) for r in kept.where("doc_id < 60").collect()}
    assert good == {i: rows[i] for i in range(1, 60, 2)}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizers")
def test_whole_run(spark, sf0001, tmp_path):
    found = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert 0 < found.select("doc_id").distinct().count() < documents.count()
    assert found.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0

    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
