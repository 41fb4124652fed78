"""Header CSV files: column profiles and the choice of a forest."""

import pytest
from pyspark.sql import functions as F

from tabquant.operators import classifiers as clf
from tabquant.operators.metrics import weighted_metrics
from tabquant.plans.csv_files import profile_csv_files
from tabquant.plans.passengers import select_passenger_forest


def test_types_are_judged_on_every_field(spark, tmp_path):
    columns = {
        "whole": ["1", " 01 ", "+2", "NA", "-9223372036854775808"],
        "huge": ["1", "9223372036854775808", "", "", ""],
        "exact": ["9007199254740993", "9007199254740992", "", "", ""],
        "number": ["1", "1.0", "10e-1", ".5", "5."],
        "text": ["1", "01", "1e", "NA", " "],
        "case": ["a", "A", "a ", "a", '"x, ""y"""'],
        "none": ["", "NA", "  ", "", "NA"],
        "date": ["2020-01-02", "1", "1", "1", "nan"],
    }
    lines = [",".join(columns)] + [",".join(row) for row in zip(*columns.values())]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.csv").write_text("k,dotted.name\n")
    found = {(r.table_name, r.column_name): tuple(r)[3:] for r in profile_csv_files(
        spark, {"a": f"{tmp_path}/a.csv", "b": f"{tmp_path}/b.csv"}).collect()}
    mean = found.pop(("a", "whole"))
    assert mean[:4] == ("whole", 5, 1, 3) and mean[4] == pytest.approx(-(2**63) / 4)
    assert found.pop(("a", "huge"))[:4] == ("number", 5, 3, 2)
    assert found.pop(("a", "exact"))[:4] == ("whole", 5, 3, 2)
    assert found == {
        ("a", "number"): ("number", 5, 0, 3, 1.7), ("a", "text"): ("text", 5, 2, 3, None),
        ("a", "case"): ("text", 5, 0, 4, None), ("a", "none"): ("empty", 5, 5, 0, None),
        ("a", "date"): ("text", 5, 0, 3, None),
        ("b", "k"): ("empty", 0, 0, 0, None), ("b", "dotted.name"): ("empty", 0, 0, 0, None)}


def test_different_fields_are_stored_before_they_are_judged(spark, tmp_path):
    (tmp_path / "a.csv").write_text("k\n1\n01\n")
    profile = profile_csv_files(spark, {"a": f"{tmp_path}/a.csv"})
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "parquet" in plan and "csv" not in plan.replace(str(tmp_path), "")
    assert profile.first().n_distinct == 1


@pytest.fixture(scope="module")
def passenger_files(spark, sf001, scratch):
    folder = f"{scratch}/passenger_files"
    spark.read.parquet(f"{sf001}/passengers.parquet").write.options(
        header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
    return folder


@pytest.mark.parametrize("metric", ["accuracy", "weightedPrecision"])
def test_best_forest_is_refitted_and_saved(spark, passenger_files, scratch, metric):
    from pyspark.ml import PipelineModel
    output = f"{scratch}/selection_{metric}"
    rows = select_passenger_forest(spark, passenger_files, metric, forests=((1, 1), (5, 5)), output=output).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == 2 and len(best) == 1 and best[0].mean_metric == max(r.mean_metric for r in rows)
    assert all(0 <= r.mean_metric <= 1 and r.metric == metric for r in rows)
    forest = PipelineModel.load(f"{output}/model").stages[-1]
    assert forest.getNumTrees == best[0].trees


def test_means_equal_folds_fitted_one_by_one(spark):
    # labels follow x except in fold 2
    rows = spark.range(300).select(
        (F.col("id") % 3).cast("int").alias("fold"), (F.col("id") % 10).cast("double").alias("x"), F.lit("s").alias("sex"),
        F.when(F.col("id") % 3 == 2, (F.col("id") % 2).cast("double")).otherwise((F.col("id") % 10 > 4).cast("double")).alias("label"))
    candidates = [clf.forest_pipeline(["x"], ["sex"], trees, 3) for trees in (1, 3)]
    means, best, _ = clf.select_model(rows, candidates, "fold", clf.pipeline_probability, "f1")
    for candidate, mean in zip(candidates, means):
        values = [weighted_metrics(clf.pipeline_probability(candidate.fit(rows.where(F.col("fold") != k)),
                                                            rows.where(F.col("fold") == k)), ["fold"]).first().weighted_f1
                  for k in range(3)]
        assert mean == pytest.approx(sum(values) / 3)
    assert means[best] == max(means)
    with pytest.raises(ValueError):
        clf.select_model(rows, candidates, "fold", clf.pipeline_probability, "recall")
    with pytest.raises(ValueError):
        clf.select_model(rows.where("fold = 1"), candidates, "fold", clf.pipeline_probability)
