"""Jobs over ``predictions``: scored hold-out rows of several classifiers.

Each row has a model name, the true label, an estimated probability of class 1
(``score``) and a 0/1 prediction. Every job evaluates all models at once,
grouped by ``model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabquant.functions.columns import ratio
from tabquant.operators import metrics
from tabquant.operators.calibration import calibrated_scores
from tabquant.sources.tables import read_table


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.threshold_table(_scored(spark, tables_dir))


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled rows whose prediction equals the label, per model."""
    return metrics.accuracy(_scored(spark, tables_dir))


def error_rate_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled rows whose prediction differs from the label, per model."""
    return metrics.error_rate(_scored(spark, tables_dir))


def confusion_counts_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positives and negatives per model."""
    return metrics.confusion_counts(_scored(spark, tables_dir))


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per actual and predicted class per model, zero cells included."""
    return metrics.confusion_matrix(_scored(spark, tables_dir))


def precision_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision of each predicted class per model."""
    return metrics.precision_by_label(_scored(spark, tables_dir))


def weighted_metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-size-weighted precision, recall and F1, with accuracy, per model."""
    return metrics.weighted_metrics(_scored(spark, tables_dir))


def misclassified_rows(spark: SparkSession, tables_dir: str, correct: bool = False) -> DataFrame:
    """Scored rows the model got wrong, or with ``correct`` the ones it got right."""
    return metrics.misclassified(_scored(spark, tables_dir), correct)


def score_to_class(spark: SparkSession, tables_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Each row's probability turned into a class at ``cutoff`` (equal gives 1)."""
    return _scored(spark, tables_dir).select(
        "row_id", "model", "score", metrics.score_to_class(cutoff).alias("predicted_class"))


def threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives and negatives at or above every distinct score of each model."""
    return metrics.threshold_counts(_table(spark, tables_dir))


def precision_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision at every distinct score threshold."""
    return metrics.precision_by_threshold(_table(spark, tables_dir))


def recall_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall at every distinct score threshold."""
    return metrics.recall_by_threshold(_table(spark, tables_dir))


def f1_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 at every distinct score threshold."""
    return metrics.f1_by_threshold(_table(spark, tables_dir))


def fbeta_by_threshold(spark: SparkSession, tables_dir: str, beta: float = 2.0) -> DataFrame:
    """F-beta at every distinct score threshold, beta 2 by default."""
    return metrics.fbeta_by_threshold(_table(spark, tables_dir), beta)


def pr_curve(spark: SparkSession, tables_dir: str, anchor: str = "first") -> DataFrame:
    """Precision-recall points from the highest threshold down, after an anchor at recall 0."""
    return metrics.pr_curve(_table(spark, tables_dir), anchor)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points from the highest threshold down, between (0, 0) and (1, 1)."""
    return metrics.roc_curve(_table(spark, tables_dir))


def area_under_pr(spark: SparkSession, tables_dir: str, anchor: str = "first") -> DataFrame:
    """Trapezoid area under each model's precision-recall curve."""
    return metrics.area_under_pr(_table(spark, tables_dir), anchor)


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under each model's ROC curve."""
    return metrics.area_under_roc(_table(spark, tables_dir))


def binned_area_under_roc(spark: SparkSession, tables_dir: str, max_bins: int = 1000) -> DataFrame:
    """Area under each model's ROC curve from at most ``max_bins`` score bins."""
    return metrics.binned_area_under_roc(_scored(spark, tables_dir), max_bins)


def evaluation_report(spark: SparkSession, tables_dir: str, anchor: str = "first") -> DataFrame:
    """One row per model: counts, accuracy, error, per-class precision and both curve areas.

    The counts come from one aggregate over the labelled rows; the areas from
    one pass over the threshold table (rows with a NULL score left out there).
    """
    scored = _scored(spark, tables_dir)
    label, pred = F.col("label"), F.col("prediction")
    counts = scored.where(label.isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.avg((pred == label).cast("double")).alias("accuracy"),
        F.avg((pred != label).cast("double")).alias("error_rate"))
    areas = metrics.curve_areas(metrics.threshold_table(scored), anchor)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.join(areas, "model", "left").select(
        "model", "n", "tp", "fp", "tn", "fn", "accuracy", "error_rate",
        ratio(tn, tn + fn).alias("precision_0"), ratio(tp, tp + fp).alias("precision_1"),
        "auc_roc", "auc_pr")


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's scores as honest probabilities, so that one cutoff means the same for all models."""
    return calibrated_scores(_scored(spark, tables_dir))
