"""Evaluation jobs against SQL stating their results, hand-worked cases, Spark ML and brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tabquant.functions.columns import with_bucket_index
from tabquant.operators import metrics
from tabquant.plans import evaluation

SQL_JOBS = ["accuracy_by_model", "error_rate_by_model", "confusion_counts_by_model",
            "confusion_matrix_by_model", "precision_by_label", "weighted_metrics_by_model",
            "misclassified_rows", "score_to_class", "threshold_counts", "precision_by_threshold",
            "recall_by_threshold", "f1_by_threshold", "fbeta_by_threshold", "pr_curve",
            "roc_curve", "area_under_pr", "area_under_roc", "evaluation_report", "score_calibration"]


@pytest.fixture(scope="module")
def ten_rows(spark):
    """TP 3, FP 1, FN 2, TN 4, scored by the 0/1 prediction itself."""
    rows = ([(1.0, 1.0)] * 3 + [(0.0, 1.0)] * 1 + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4)
    return spark.createDataFrame([("m", i, lab, pred, pred) for i, (lab, pred) in enumerate(rows)],
                                 "model string, row_id int, label double, prediction double, score double")


def _by_point(df, *cols):
    """Curve points in order, flattened to one list of coordinates."""
    return [r[c] for r in df.orderBy("point_no").collect() for c in cols]


def test_ten_row_counts(ten_rows):
    acc = metrics.accuracy(ten_rows).first()
    assert acc["n"] == 10 and acc["accuracy"] == pytest.approx(0.7)
    prec = {r["class"]: r["precision"] for r in metrics.precision_by_label(ten_rows).collect()}
    assert prec == pytest.approx({0.0: 2 / 3, 1.0: 0.75})


def test_ten_row_curves(ten_rows):
    table = metrics.threshold_table(ten_rows)
    f1 = {r["threshold"]: r["f1"] for r in metrics.f1_by_threshold(table).collect()}
    f2 = {r["threshold"]: r["fbeta"] for r in metrics.fbeta_by_threshold(table, 2.0).collect()}
    assert f1 == pytest.approx({1.0: 2 / 3, 0.0: 2 / 3}) and f2 == pytest.approx({1.0: 0.625, 0.0: 5 / 6})
    roc = _by_point(metrics.roc_curve(table), "fpr", "tpr")
    assert roc == pytest.approx([0, 0, 0.2, 0.6, 1, 1, 1, 1])
    pr = _by_point(metrics.pr_curve(table), "recall", "precision")
    assert pr == pytest.approx([0, 0.75, 0.6, 0.75, 1, 0.5])
    assert metrics.area_under_roc(table).first()["area"] == pytest.approx(0.7)
    assert metrics.area_under_pr(table).first()["area"] == pytest.approx(0.7)
    assert metrics.area_under_pr(table, anchor="one").first()["area"] == pytest.approx(0.775)


@pytest.mark.parametrize("labels, area", [((0.0, 0.0), 0.0), ((1.0, 1.0), 1.0)])
def test_one_class_roc_area(spark, labels, area):
    df = spark.createDataFrame([("m", labels[0], 1.0, 1.0), ("m", labels[1], 0.0, 0.0)],
                               "model string, label double, prediction double, score double")
    assert metrics.area_under_roc(metrics.threshold_table(df)).first()["area"] == area


def _random_scores(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        model = "a" if i % 3 else "b"
        label = float(rng.random() < 0.4)
        score = round(min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * label, 0.2))), 3)
        rows.append((model, i, label, score, float(score >= 0.5)))
    rows.append(("a", n, None, 0.5, 1.0))       # unlabelled row, left out
    rows.append(("b", n + 1, 1.0, None, 0.0))   # unscored row, left out of curves
    return spark.createDataFrame(rows, "model string, row_id int, label double, score double, prediction double")


def test_run_length_does_not_change_results(spark):
    df = _random_scores(spark)
    cols = ["model", "threshold", "point_no", "tp", "fp", "positives", "negatives"]
    one = sorted(tuple(r) for r in metrics.threshold_table(df, run_bits=30).select(*cols).collect())
    many = sorted(tuple(r) for r in metrics.threshold_table(df, run_bits=4).select(*cols).collect())
    assert one == many


def test_roc_area_is_pairwise_probability(spark):
    df = _random_scores(spark, n=600)
    got = {r["model"]: r["area"] for r in metrics.area_under_roc(metrics.threshold_table(df, run_bits=3)).collect()}
    rows = [r for r in df.collect() if r["label"] is not None and r["score"] is not None]
    for model in ("a", "b"):
        pos = [r["score"] for r in rows if r["model"] == model and r["label"] == 1.0]
        neg = [r["score"] for r in rows if r["model"] == model and r["label"] == 0.0]
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
        assert got[model] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_areas_match_spark_ml(spark):
    df = _random_scores(spark).where(F.col("model") == "a").where(F.col("label").isNotNull())
    table = metrics.threshold_table(df, run_bits=3)
    ours = table.transform(metrics.curve_areas).first()
    with_raw = df.select("label", F.array(-F.col("score"), F.col("score")).alias("raw"))
    from pyspark.ml.functions import array_to_vector
    vec = with_raw.select("label", array_to_vector("raw").alias("rawPrediction"))
    ev = BinaryClassificationEvaluator(numBins=0)
    assert ours["auc_roc"] == pytest.approx(ev.evaluate(vec, {ev.metricName: "areaUnderROC"}), abs=1e-9)
    assert ours["auc_pr"] == pytest.approx(ev.evaluate(vec, {ev.metricName: "areaUnderPR"}), abs=1e-9)


def test_binned_area_close_to_exact(spark, sf001):
    binned = {r["model"]: r["area"] for r in evaluation.binned_area_under_roc(spark, sf001).collect()}
    exact = {r["model"]: r["area"] for r in evaluation.area_under_roc(spark, sf001).collect()}
    assert binned.keys() == exact.keys()
    for model in exact:
        assert 0.0 <= binned[model] <= 1.0
        assert binned[model] == pytest.approx(exact[model], abs=0.01)


def test_binned_area_exact_with_few_scores(spark):
    df = _random_scores(spark)
    binned = {r["model"]: r["area"] for r in metrics.binned_area_under_roc(df, max_bins=1000).collect()}
    exact = {r["model"]: r["area"] for r in metrics.area_under_roc(metrics.threshold_table(df)).collect()}
    assert binned == pytest.approx(exact, abs=1e-12)
    coarse = {r["model"]: r["area"] for r in metrics.binned_area_under_roc(df, max_bins=50).collect()}
    assert coarse == pytest.approx(exact, abs=0.01)


@pytest.mark.parametrize("m", [0, 1, 5, 31, 32, 33, 63, 64, 127, 999])
def test_bucket_lookup_equals_brute_force(spark, m):
    rng = random.Random(m)
    bounds = sorted(round(rng.random(), 2) for _ in range(m))
    values = [round(rng.random(), 2) for _ in range(200)] + bounds[:5]
    df = spark.createDataFrame([(v,) for v in values], "value double").withColumn(
        "_bounds", F.array(*[F.lit(float(b)) for b in bounds]).cast("array<double>"))
    df = df.withColumn("_coarse", with_bucket_index(F.col("_bounds")))
    got = [r[0] for r in df.select(metrics._bucket_of("_bounds", "value")).collect()]
    assert got == [sum(1 for b in bounds if b >= v) for v in values]
