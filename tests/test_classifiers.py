"""Classifier jobs: closed forms against SQL, logistic fits against NumPy, forest invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabquant.plans import admissions, passengers

SQL_JOBS = [(admissions, n) for n in [
    "admission_features", "admission_split", "split_counts", "naive_bayes_parameters",
    "naive_bayes_scoring", "saved_model_scoring", "naive_bayes_admissions",
    "naive_bayes_split_evaluation"]] + [(passengers, "passenger_typed")]


def _xy(spark, tables, train_only_ids=None):
    rows = (spark.read.parquet(f"{tables}/admissions.parquet")
            .where("gre IS NOT NULL AND gpa IS NOT NULL").collect())
    if train_only_ids is not None:
        rows = [r for r in rows if r["applicant_id"] not in train_only_ids]
    x = np.array([[r["gre"], r["gpa"], r["rank"]] for r in rows], dtype=float)
    y = np.array([r["admit"] for r in rows], dtype=float)
    return x, y


def newton(x, y, reg=0.0, steps=100):
    """Minimise mean log-loss + reg/2 |w|^2 by Newton's method (no intercept)."""
    n, d = x.shape
    w = np.zeros(d)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) / n + reg * w
        hess = (x.T * (p * (1 - p))) @ x / n + reg * np.eye(d)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-15:
            break
    return w


def test_logistic_weights_reach_the_maximiser(spark, sf001):
    x, y = _xy(spark, sf001)
    want = newton(x, y)
    got = {r["feature"]: r["weight"] for r in admissions.logistic_weights(spark, sf001).collect()}
    assert [got["gre"], got["gpa"], got["rank"]] == pytest.approx(want, rel=1e-4, abs=1e-6)


def test_ridge_weights_and_path(spark, sf001):
    x, y = _xy(spark, sf001)
    got = {r["feature"]: r["weight"] for r in admissions.ridge_logistic_weights(spark, sf001, 0.1).collect()}
    assert [got["gre"], got["gpa"], got["rank"]] == pytest.approx(newton(x, y, 0.1), rel=1e-4, abs=1e-7)
    path = admissions.ridge_weight_path(spark, sf001).collect()
    norms = sorted({(r["reg"], r["norm"]) for r in path})
    assert len(norms) == 5
    assert all(b[1] <= a[1] + 1e-9 for a, b in zip(norms, norms[1:]))


def test_logistic_scoring_probabilities(spark, sf001):
    x, y = _xy(spark, sf001)
    w = newton(x, y)
    rows = admissions.logistic_scoring(spark, sf001).collect()
    assert len(rows) == len(y)
    probs = sorted(r["probability"] for r in rows)
    assert probs == pytest.approx(sorted(1 / (1 + np.exp(-x @ w))), abs=1e-4)
    assert all(r["prediction"] == float(r["probability"] >= 0.5) for r in rows)


def test_logistic_admissions_fits_training_rows(spark, sf001, scratch):
    out = admissions.logistic_admissions(spark, sf001, output=f"{scratch}/logistic_adm")
    rows = out.collect()
    test_ids = {r["applicant_id"] for r in rows}
    x, y = _xy(spark, sf001, train_only_ids=test_ids)
    w = newton(x, y)
    by_id = {r["applicant_id"]: r for r in spark.read.parquet(f"{sf001}/admissions.parquet")
             .where(F.col("applicant_id").isin(list(test_ids)[:200])).collect()}
    for r in rows:
        if r["applicant_id"] in by_id:
            a = by_id[r["applicant_id"]]
            p = 1 / (1 + np.exp(-(w @ np.array([a["gre"], a["gpa"], a["rank"]], dtype=float))))
            assert r["probability"] == pytest.approx(p, abs=1e-4)
    for part in ["accuracy", "by_threshold", "pr_curve", "roc_curve", "areas"]:
        assert spark.read.parquet(f"{scratch}/logistic_adm/{part}").count() > 0


def test_random_forest_votes(spark, sf001, scratch):
    out = admissions.random_forest_admissions(spark, sf001, output=f"{scratch}/forest_adm").collect()
    assert out and all(0 <= r["votes"] <= 5 for r in out)
    assert all(r["prediction"] == float(r["votes"] >= 3) for r in out)
    accuracy = np.mean([r["prediction"] == r["label"] for r in out])
    majority = max(np.mean([r["label"] == 1.0 for r in out]), np.mean([r["label"] == 0.0 for r in out]))
    assert accuracy >= majority - 0.01
    report = spark.read.parquet(f"{scratch}/forest_adm/report").first()
    assert report["test_rows"] == len(out) and report["error_rate"] == pytest.approx(1 - accuracy)


def test_hard_and_soft_votes_mostly_agree(spark, sf001):
    row = admissions.forest_hard_soft_agreement(spark, sf001).first()
    assert row["test_rows"] > 0 and 0.5 <= row["agreement"] <= 1.0
    assert row["agree_rows"] + row["hard_only_right"] + row["soft_only_right"] == row["test_rows"]


def test_cross_validation_folds(spark, sf001, scratch):
    rows = {r["fold"]: r for r in passengers.passenger_cross_validation(
        spark, sf001, output=f"{scratch}/passenger_cv").collect()}
    assert set(rows) == {"0", "1", "2", "mean"}
    valid = spark.read.parquet(f"{sf001}/passengers.parquet").where(F.col("survived").isin("0", "1")).count()
    assert sum(rows[k]["n_rows"] for k in "012") == valid
    assert rows["mean"]["accuracy"] == pytest.approx(np.mean([rows[k]["accuracy"] for k in "012"]))
    assert all(rows[k]["accuracy"] > 0.6 for k in "012")


def test_passenger_forest_scoring(spark, sf001, scratch):
    rows = passengers.passenger_forest_scoring(spark, sf001, folder=f"{scratch}/passenger_forest").collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == float(r["probability"] > 0.5) for r in rows)
    accuracy = np.mean([r["prediction"] == r["label"] for r in rows])
    majority = max(np.mean([r["label"] == 1.0 for r in rows]), np.mean([r["label"] == 0.0 for r in rows]))
    assert accuracy >= majority


def test_forest_shape_and_hard_vote_is_tree_majority(spark, sf001):
    from tabquant.operators import classifiers as clf
    _, train, test = admissions._split_vectors(spark, sf001)
    model = clf.forest_fit(train, trees=5, depth=4, bins=32, seed=17)
    assert model.getNumTrees == 5 and all(t.depth <= 4 for t in model.trees)
    voted = clf.forest_votes(model, test)
    for i, tree in enumerate(model.trees):
        voted = tree.setPredictionCol(f"tree_{i}").setRawPredictionCol("").setProbabilityCol("") \
            .transform(voted)
    rows = voted.collect()
    assert rows
    for r in rows:
        count = sum(int(r[f"tree_{i}"]) for i in range(5))
        assert r["votes"] == count and r["prediction"] == float(count >= 3)


def test_models_are_compared_on_the_same_rows(spark, sf001):
    rows = {r.model: r for r in admissions.admission_model_comparison(spark, sf001).collect()}
    assert set(rows) == {"naive_bayes", "random_forest", "logistic"}
    assert len({(r.test_rows, r.tp + r.fn) for r in rows.values()}) == 1
    for r in rows.values():
        assert r.tp + r.fp + r.tn + r.fn == r.test_rows and r.accuracy == (r.tp + r.tn) / r.test_rows
        assert r.auc_roc == pytest.approx((r.tp / (r.tp + r.fn) + r.tn / (r.tn + r.fp)) / 2)
        assert r.rank_no == 1 + sum(o.accuracy > r.accuracy for o in rows.values())
    alone = admissions.naive_bayes_split_evaluation(spark, sf001).first()
    assert all(rows["naive_bayes"][c] == alone[c] for c in ["test_rows", "tp", "fp", "tn", "fn"])
