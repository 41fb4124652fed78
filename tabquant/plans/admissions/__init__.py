"""Jobs over ``admissions``: admit (label), gre, gpa and school rank per applicant.

Rows missing gre or gpa are left out, as a parser of the raw file could not
read them; repeated rows count each time. The 70/30 split is a seeded draw on
``applicant_id`` (:func:`tabquant.operators.classifiers.split_flag`), so it is
repeatable and independent of partitioning.

The three train-and-evaluate jobs store the scored test rows first and derive
every report from the stored rows, so the model is fitted and applied once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabquant.functions.columns import ratio
from tabquant.operators import classifiers as clf
from tabquant.operators import metrics
from tabquant.session import new_work_folder, run_concurrently
from tabquant.sources.sinks import replace_parquet, write_parquet
from tabquant.sources.quote_files import drop_header_by_first_field
from tabquant.sources.tables import read_table
from tabquant.sources.text import scan_text

FEATURES = ["gre", "gpa", "rank"]
KEY = "applicant_id"


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows as ``(applicant_id, label, gre, gpa, rank)`` doubles."""
    admissions = read_table(spark, tables_dir, "admissions").withColumnRenamed("admit", "label")
    return clf.labelled_points(admissions, "label", FEATURES, KEY)


def points_from_lines(lines: DataFrame, columns: Sequence[str] = (KEY, "admit", *FEATURES),
                      header_token: str = KEY) -> DataFrame:
    """Admissions rows from raw comma-separated text lines.

    Every header line (first field equal to ``header_token``, however often it
    recurs) is dropped, the rest are split on commas and each field is trimmed
    and cast; a line whose gre or gpa cannot be read is left out, as is one
    without the key.
    """
    body = drop_header_by_first_field(lines.withColumnRenamed(lines.columns[0], "value"), header_token)
    fields = F.split(F.col("value"), ",", -1)
    parsed = body.select(*[F.trim(F.get(fields, i)).alias(c) for i, c in enumerate(columns)])
    typed = parsed.select(F.col(KEY).try_cast("bigint").alias(KEY),
                          F.col("admit").try_cast("double").alias("label"),
                          *[F.col(f).try_cast("double").alias(f) for f in FEATURES])
    return clf.labelled_points(typed.where(F.col(KEY).isNotNull() & F.col("label").isNotNull()),
                               "label", FEATURES, KEY)


def _vectors(points: DataFrame) -> DataFrame:
    return clf.assemble(points, FEATURES)


def _split(points: DataFrame, train: float = 0.7, seed: int = 17) -> DataFrame:
    return points.withColumn("is_train", clf.split_flag(KEY, train, seed))


def admission_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled points: the admit label and the raw features ``[gre, gpa, rank]``."""
    return _points(spark, tables_dir).select(KEY, "label", clf.feature_array(FEATURES).alias("features"))


def admission_split(spark: SparkSession, tables_dir: str, train: float = 0.7,
                    seed: int = 17) -> DataFrame:
    """Training or test membership of every complete row, about ``train`` in training."""
    return _split(_points(spark, tables_dir), train, seed).select(KEY, "is_train")


def split_counts(spark: SparkSession, tables_dir: str, train: float = 0.7, seed: int = 17) -> DataFrame:
    """Row counts of the training and test sets."""
    return admission_split(spark, tables_dir, train, seed).groupBy("is_train").agg(
        F.count(F.lit(1)).alias("n"))


def _naive_bayes(spark: SparkSession, tables_dir: str):
    vectors = _vectors(_points(spark, tables_dir))
    return vectors, clf.naive_bayes_fit(vectors)


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log priors and log feature weights of naive Bayes fitted on every complete row."""
    _, model = _naive_bayes(spark, tables_dir)
    return clf.naive_bayes_parameters(spark, model, FEATURES)


def naive_bayes_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete row scored by naive Bayes fitted on all of them."""
    vectors, model = _naive_bayes(spark, tables_dir)
    return clf.naive_bayes_log_odds(model, vectors).select(KEY, "label", "log_odds", "prediction")


def saved_model_scoring(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Save the fitted naive Bayes model, load it back and score every complete row with it."""
    folder = folder or new_work_folder(spark, "naive_bayes_model")
    vectors, model = _naive_bayes(spark, tables_dir)
    model.write().overwrite().save(folder)
    loaded = NaiveBayesModel.load(folder)
    return clf.naive_bayes_log_odds(loaded, vectors).select(KEY, "label", "log_odds", "prediction")


def logistic_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of logistic regression without intercept or penalty on every complete row."""
    return ridge_logistic_weights(spark, tables_dir, 0.0)


def ridge_logistic_weights(spark: SparkSession, tables_dir: str, reg: float = 0.1) -> DataFrame:
    """Weights of L2-penalised logistic regression without intercept."""
    model = clf.logistic_fit(_vectors(_points(spark, tables_dir)), reg)
    return clf.logistic_weights(spark, model, FEATURES)


def ridge_weight_path(spark: SparkSession, tables_dir: str,
                      regs: Sequence[float] = (0.0, 0.001, 0.01, 0.1, 1.0),
                      parallelism: int = 5) -> DataFrame:
    """Weights and their Euclidean length for each penalty: how the penalty shrinks them.

    The feature vectors are cached once and the penalties are fitted on them
    as concurrent jobs.
    """
    vectors = _vectors(_points(spark, tables_dir)).cache()
    try:
        models = clf.fit_concurrently([lambda r=r: clf.logistic_fit(vectors, r) for r in regs],
                                      parallelism)
    finally:
        vectors.unpersist()
    rows = []
    for reg, model in zip(regs, models):
        w = model.coefficients.toArray()
        norm = float(sum(x * x for x in w) ** 0.5)
        rows += [(float(reg), f, float(w[j]), norm) for j, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "reg double, feature string, weight double, norm double")


def logistic_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete row's probability under the unpenalised weights, and its class at one half."""
    vectors = _vectors(_points(spark, tables_dir))
    model = clf.logistic_fit(vectors, 0.0)
    return clf.logistic_probability(model, vectors).select(KEY, "label", "probability", "prediction")


# ------------------------------------------------------------ train, score, report

def _split_vectors(spark: SparkSession, tables_dir: str | None,
                   points: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    split = _vectors(_split(points if points is not None else _points(spark, tables_dir)))
    return split, split.where("is_train"), split.where("NOT is_train")


def _report(scored: DataFrame, score: str) -> DataFrame:
    """Counts, accuracy, error, per-class precision and curve areas of stored test predictions."""
    single = scored.withColumn("model", F.lit("test"))
    label, pred = F.col("label"), F.col("prediction")
    counts = single.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"))
    areas = metrics.curve_areas(metrics.threshold_table(single, score=score))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.join(areas, "model", "left").select(
        "model", "test_rows", ratio(tp + tn, F.col("test_rows")).alias("accuracy"),
        ratio(fp + fn, F.col("test_rows")).alias("error_rate"), "tp", "fp", "tn", "fn",
        ratio(tn, tn + fn).alias("precision_0"), ratio(tp, tp + fp).alias("precision_1"),
        "auc_roc", "auc_pr")


def _write_curves(stored: DataFrame, model: str, score: str, output: str) -> None:
    """Store accuracy, per-threshold precision, recall, F1 and F2, both curves and their areas.

    The threshold table is stored once; the reports read it and are written as
    concurrent jobs.
    """
    single = stored.withColumn("model", F.lit(model))
    table = replace_parquet(metrics.threshold_table(single, score=score), f"{output}/thresholds")
    reports = {"accuracy": metrics.accuracy(single), "by_threshold": metrics.scores_by_threshold(table),
               "pr_curve": metrics.pr_curve(table), "roc_curve": metrics.roc_curve(table),
               "areas": metrics.curve_areas(table)}
    run_concurrently([lambda name=name, df=df: write_parquet(df, f"{output}/{name}")
                      for name, df in reports.items()])


def _naive_bayes_split(spark: SparkSession, tables_dir: str, output: str,
                       points: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Fit on the training rows, store the scored test rows; returns them and the training count.

    The training count runs as a concurrent job beside the fit-score-store chain.
    """
    split, train, test = _split_vectors(spark, tables_dir, points)

    def fit_score_store() -> DataFrame:
        model = clf.naive_bayes_fit(train)
        scored = clf.naive_bayes_log_odds(model, test).select(KEY, "label", "prediction")
        return replace_parquet(scored, f"{output}/predictions")

    stored, train_rows = run_concurrently([fit_score_store, train.count])
    return stored, train_rows


def naive_bayes_admissions(spark: SparkSession, tables_dir: str, output: str | None = None,
                           points: DataFrame | None = None) -> DataFrame:
    """Split 70/30, fit naive Bayes on training rows, score the test rows and store its quality.

    Stores the test predictions, a one-row quality report (training and test
    counts, accuracy, confusion counts, curve areas of the 0/1 predictions), the
    confusion matrix and the threshold curves under ``output``; returns the
    stored predictions. ``points`` replaces the admissions table as input.
    """
    output = output or new_work_folder(spark, "naive_bayes_admissions")
    stored, train_rows = _naive_bayes_split(spark, tables_dir, output, points)
    report = _report(stored, "prediction").drop("model") \
        .select(F.lit(train_rows).cast("bigint").alias("train_rows"), "*")
    matrix = metrics.confusion_matrix(stored.withColumn("model", F.lit("naive_bayes")))
    run_concurrently([lambda: write_parquet(report, f"{output}/report"),
                      lambda: write_parquet(matrix, f"{output}/confusion_matrix"),
                      lambda: _write_curves(stored, "naive_bayes", "prediction", f"{output}/curves")])
    return stored


def naive_bayes_from_text(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Naive Bayes on admissions read from raw text lines with header lines.

    Lines are read as text, header lines dropped, fields split and cast, then
    the same split, fit, scoring and reports as :func:`naive_bayes_admissions`.
    """
    points = points_from_lines(scan_text(spark, path))
    return naive_bayes_admissions(spark, None, output, points)


def naive_bayes_split_evaluation(spark: SparkSession, tables_dir: str,
                                 output: str | None = None) -> DataFrame:
    """One row of held-out naive Bayes quality: counts, accuracy, confusion counts, curve areas."""
    output = output or new_work_folder(spark, "naive_bayes_evaluation")
    stored, train_rows = _naive_bayes_split(spark, tables_dir, output)
    return _report(stored, "prediction").select(
        F.lit(train_rows).cast("bigint").alias("train_rows"), "test_rows", "accuracy",
        "tp", "fp", "tn", "fn", "auc_roc", "auc_pr")


def _forest_split(spark: SparkSession, tables_dir: str):
    split, train, test = _split_vectors(spark, tables_dir)
    model = clf.forest_fit(train, trees=5, depth=4, bins=32, seed=17)
    return model, train, test


def random_forest_admissions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split 70/30, train a five-tree forest, predict test rows by majority vote, store its quality.

    Stores the test predictions with their vote counts and a one-row report:
    training and test counts, error rate and accuracy, confusion counts,
    precision of each class, and the areas under the ROC and PR curves of the
    0/1 predictions and of the vote share.
    """
    output = output or new_work_folder(spark, "random_forest_admissions")
    model, train, test = _forest_split(spark, tables_dir)
    scored = clf.forest_votes(model, test).select(KEY, "label", "prediction", "votes")
    stored, train_rows = run_concurrently(
        [lambda: replace_parquet(scored, f"{output}/predictions"), train.count])
    by_votes = metrics.curve_areas(metrics.threshold_table(
        stored.withColumn("model", F.lit("test")).withColumn("share", F.col("votes") / 5.0),
        score="share")).select("model", F.col("auc_roc").alias("auc_roc_votes"),
                               F.col("auc_pr").alias("auc_pr_votes"))
    report = _report(stored, "prediction").join(by_votes, "model", "left").drop("model") \
        .select(F.lit(train_rows).cast("bigint").alias("train_rows"), "*")
    write_parquet(report, f"{output}/report")
    return stored


def forest_hard_soft_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often majority votes and averaged probabilities of one forest agree on the test rows.

    One row: test rows, rows where both predictions agree, the agreement share,
    the accuracy of each rule and the rows only one of them gets right.
    """
    model, _, test = _forest_split(spark, tables_dir)
    both = clf.forest_soft(model, clf.forest_votes(model, test))
    hard, soft, label = F.col("prediction"), F.col("soft_prediction"), F.col("label")
    return both.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(hard == soft).alias("agree_rows"),
        F.avg((hard == soft).cast("double")).alias("agreement"),
        F.avg((hard == label).cast("double")).alias("hard_accuracy"),
        F.avg((soft == label).cast("double")).alias("soft_accuracy"),
        F.count_if((hard == label) & (soft != label)).alias("hard_only_right"),
        F.count_if((soft == label) & (hard != label)).alias("soft_only_right"))


def logistic_admissions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split 70/30, fit logistic regression without intercept or penalty, score and report.

    Stores the test predictions, the accuracy, precision, recall, F1 and F2 at
    every probability threshold, the PR and ROC curves and their areas.
    """
    output = output or new_work_folder(spark, "logistic_admissions")
    _, train, test = _split_vectors(spark, tables_dir)
    model = clf.logistic_fit(train, 0.0)
    scored = clf.logistic_probability(model, test).select(KEY, "label", "probability", "prediction")
    stored = replace_parquet(scored, f"{output}/predictions")
    _write_curves(stored, "logistic", "probability", output)
    return stored


def admission_model_comparison(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Naive Bayes, the five-tree forest and logistic regression, fitted and tested on the same rows.

    One split serves all three models, which are fitted as concurrent jobs. Their test
    predictions are stored together under ``<output>/predictions`` and evaluated in one
    pass. Returns one row per model, with a rank by accuracy that equals share.
    """
    output = output or new_work_folder(spark, "admission_comparison")
    split, train, test = _split_vectors(spark, tables_dir)
    split.persist()
    try:
        bayes, forest, logistic = run_concurrently([
            lambda: clf.naive_bayes_fit(train), lambda: clf.forest_fit(train, trees=5, depth=4, bins=32, seed=17),
            lambda: clf.logistic_fit(train, 0.0)])
        scored = {"naive_bayes": clf.naive_bayes_log_odds(bayes, test), "random_forest": clf.forest_votes(forest, test),
                  "logistic": clf.logistic_probability(logistic, test)}
        stored = replace_parquet(reduce(DataFrame.unionByName, [
            df.select(F.lit(name).alias("model"), KEY, "label", "prediction") for name, df in scored.items()]),
            f"{output}/predictions")
    finally:
        split.unpersist()
    areas = metrics.curve_areas(metrics.threshold_table(stored, score="prediction"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    compared = metrics.confusion_counts(stored).join(areas, "model").withColumn("test_rows", tp + fp + tn + fn)
    return compared.select(
        "model", "test_rows", "tp", "fp", "tn", "fn", ratio(tp + tn, F.col("test_rows")).alias("accuracy"), "auc_roc",
        "auc_pr", F.rank().over(Window.orderBy(F.desc(tp + tn))).alias("rank_no"))  # three rows
