"""Attention classifier: features of odd texts and accuracy on documents set aside."""

import numpy as np
from pyspark.sql import functions as F

from tabquant.llm.attention_quality import FEATURES, fit, passage_features, score


def test_features_do_not_depend_on_neighbours():
    texts = ["", "a", " \n ", "word " * 500, "é" * 700, "x" * 512, "last one"]
    together, sizes = passage_features(texts)
    alone = [passage_features([t]) for t in texts]
    assert sizes.tolist() == [int(n[0]) for _, n in alone] == [1, 1, 1, 5, 3, 1, 1]
    assert together.shape == (13, FEATURES) and np.isfinite(together).all()
    np.testing.assert_allclose(together, np.vstack([x for x, _ in alone]), rtol=1e-5, atol=1e-6)


def test_held_out_accuracy(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = score(documents, fit(documents.where(~aside), labels))
    rows = found.where(aside).join(labels, "doc_id").where("label IS NOT NULL").collect()
    good, poor = ([r.score for r in rows if r.label == label] for label in (1, 0))
    better = np.mean([a > b for a in good for b in poor])
    assert min(len(good), len(poor)) > 10 and better > 0.85


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, label int")
    texts = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "a " * 400_000)], "doc_id long, text string")
    found = [r.score for r in score(texts, fit(*none)).collect()]
    assert len(found) == 4 and all(0 <= s <= 1 for s in found)
    assert score(texts.limit(0), fit(*none)).count() == 0
