"""Classifier evaluation on tables of ``(group..., label, prediction, score)`` rows.

Every metric is computed per group (by default per ``model``) and returned as a
DataFrame, so any model's scored rows can be evaluated without refitting it.
Class 1 is the positive class. Rows with a NULL label are left out everywhere;
rows with a NULL score are left out of the threshold metrics only.

Threshold metrics need, for every distinct score, the positives and negatives
scoring at or above it: a running sum in descending score order, put together
from bounded runs of scores (see :mod:`tabquant.operators.running`). The previous
point of a curve is the running count minus the row's own count, so curve areas
are plain grouped sums and need no ``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabquant.functions.columns import count_below, ratio, with_bucket_index
from tabquant.operators.running import RUN_BITS, running_sums, store_in_order

BY = ("model",)


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isNotNull())


def _is(c: str, v: float) -> Column:
    return F.col(c) == F.lit(v)


def accuracy(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rows counted and the share whose prediction equals the label."""
    return _labelled(df).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def error_rate(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rows counted and the share whose prediction differs from the label."""
    return _labelled(df).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("error_rate"))


def confusion_counts(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """True and false positives and negatives in one aggregate."""
    return _labelled(df).groupBy(*by).agg(
        F.count_if(_is("label", 1) & _is("prediction", 1)).alias("tp"),
        F.count_if(_is("label", 0) & _is("prediction", 1)).alias("fp"),
        F.count_if(_is("label", 0) & _is("prediction", 0)).alias("tn"),
        F.count_if(_is("label", 1) & _is("prediction", 0)).alias("fn"))


def confusion_matrix(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Count per actual and predicted class, the four cells always present."""
    cells = [(0.0, 0.0, "tn"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (1.0, 1.0, "tp")]
    entries = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction"),
                                 F.col(c).alias("n")) for a, p, c in cells])
    return confusion_counts(df, by).select(*by, F.inline(entries))


def precision_by_label(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Precision of each predicted class; 0 for a class never predicted."""
    entries = F.array(
        F.struct(F.lit(0.0).alias("class"), ratio(F.col("tn"), F.col("tn") + F.col("fn")).alias("precision")),
        F.struct(F.lit(1.0).alias("class"), ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision")))
    return confusion_counts(df, by).select(*by, F.inline(entries))


def weighted_metrics(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Class-size-weighted precision, recall and F1, with accuracy."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    per_class = {  # class: (correct, predicted, actual)
        0: (tn, tn + fn, tn + fp),
        1: (tp, tp + fp, tp + fn),
    }
    wp = wr = wf = F.lit(0.0)
    for correct, predicted, actual in per_class.values():
        p, r = ratio(correct, predicted), ratio(correct, actual)
        f1 = F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
        weight = ratio(actual, n)
        wp, wr, wf = wp + weight * p, wr + weight * r, wf + weight * f1
    return confusion_counts(df, by).select(
        *by, wp.alias("weighted_precision"), wr.alias("weighted_recall"),
        wf.alias("weighted_f1"), ratio(tp + tn, n).alias("accuracy"))


def misclassified(df: DataFrame, correct: bool = False) -> DataFrame:
    """Rows the model got wrong, or with ``correct`` the rows it got right; repeats kept."""
    hit = F.col("prediction") == F.col("label")
    return _labelled(df).where(hit if correct else ~hit)


def score_to_class(cutoff: float = 0.5, score: str = "score") -> Column:
    """1 where the score reaches ``cutoff`` (equal counts), else 0; NULL for a NULL score."""
    return F.when(F.col(score).isNull(), F.lit(None).cast("double")).otherwise(
        (F.col(score) >= F.lit(cutoff)).cast("double"))


def score_counts(df: DataFrame, by: Sequence[str] = BY, score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score (map-side combined)."""
    valid = _labelled(df).where(F.col(score).isNotNull())
    return valid.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(_is("label", 1)).alias("pos"), F.count_if(~_is("label", 1)).alias("neg"))


def _bucket_of(bounds: str, value: str, coarse: str = "_coarse") -> Column:
    """Number of bounds at or above ``value``: 0 for the highest scores."""
    return F.size(F.col(bounds)) - count_below(F.col(bounds), F.col(coarse), F.col(value))


def threshold_table(df: DataFrame, by: Sequence[str] = BY, score: str = "score",
                    run_bits: int = RUN_BITS) -> DataFrame:
    """Per group and distinct score (descending): running tp and fp, own counts and totals.

    Columns: ``by``, threshold, point_no (1 for the highest score), pos, neg (the
    threshold's own counts), tp, fp, positives, negatives, n_thresholds. The
    distinct scores are sorted once and stored; the running counts are put
    together from runs of ``2 ** run_bits`` of them.
    """
    counts = score_counts(df, by, score).withColumn("one", F.lit(1))
    ordered = store_in_order(counts, [*by, F.desc("threshold")])
    return running_sums(ordered, by, ["one", "pos", "neg"], totals=True, run_bits=run_bits).select(
        *by, "threshold", F.col("one_upto").cast("int").alias("point_no"), "pos", "neg",
        F.col("pos_upto").alias("tp"), F.col("neg_upto").alias("fp"), F.col("pos_total").alias("positives"),
        F.col("neg_total").alias("negatives"), F.col("one_total").alias("n_thresholds"))


def _precision(tp: Column, fp: Column) -> Column:
    return tp.cast("double") / (tp + fp).cast("double")


def threshold_counts(table: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return table.select(*by, "threshold", "tp", "fp", "positives", "negatives")


def precision_by_threshold(table: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return table.select(*by, "threshold", _precision(F.col("tp"), F.col("fp")).alias("precision"))


def recall_by_threshold(table: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return table.select(*by, "threshold", ratio(F.col("tp"), F.col("positives")).alias("recall"))


def _fbeta(beta: float) -> Column:
    """``(1 + b^2) p r / (b^2 p + r)``, 0 when the denominator is 0."""
    if beta <= 0:
        raise ValueError("beta must be positive")
    p = _precision(F.col("tp"), F.col("fp"))
    r = ratio(F.col("tp"), F.col("positives"))
    b2 = F.lit(float(beta) ** 2)
    den = b2 * p + r
    return F.when(den == 0, F.lit(0.0)).otherwise((1 + b2) * p * r / den)


def fbeta_by_threshold(table: DataFrame, beta: float = 2.0, by: Sequence[str] = BY,
                       name: str = "fbeta") -> DataFrame:
    """The F-beta score at every threshold, 0 where precision and recall are."""
    return table.select(*by, "threshold", _fbeta(beta).alias(name))


def scores_by_threshold(table: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Precision, recall, F1 and F2 at every threshold in one projection."""
    return table.select(*by, "threshold", _precision(F.col("tp"), F.col("fp")).alias("precision"),
                        ratio(F.col("tp"), F.col("positives")).alias("recall"),
                        _fbeta(1.0).alias("f1"), _fbeta(2.0).alias("f2"))


def f1_by_threshold(table: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return fbeta_by_threshold(table, 1.0, by, name="f1")


def _anchor_precision(anchor: str) -> Column:
    if anchor == "first":
        return _precision(F.col("tp"), F.col("fp"))
    if anchor == "one":
        return F.lit(1.0)
    raise ValueError("anchor must be 'first' or 'one'")


def _point(number: Column | int, threshold: Column | None, **coordinates: Column | float) -> Column:
    return F.struct(F.lit(number).cast("int").alias("point_no"), F.lit(threshold).cast("double").alias("threshold"),
                    *[F.lit(c).cast("double").alias(n) for n, c in coordinates.items()])


def pr_curve(table: DataFrame, anchor: str = "first", by: Sequence[str] = BY) -> DataFrame:
    """``(recall, precision)`` per threshold from high to low after an anchor at recall 0."""
    point = _point(F.col("point_no"), F.col("threshold"), recall=ratio(F.col("tp"), F.col("positives")),
                   precision=_precision(F.col("tp"), F.col("fp")))
    start = _point(0, None, recall=0.0, precision=_anchor_precision(anchor))
    return table.select(*by, F.inline(F.when(F.col("point_no") == 1, F.array(start, point)).otherwise(F.array(point))))


def roc_curve(table: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``(fpr, tpr)`` per threshold from high to low, between the corners (0, 0) and (1, 1)."""
    point = _point(F.col("point_no"), F.col("threshold"), fpr=ratio(F.col("fp"), F.col("negatives")),
                   tpr=ratio(F.col("tp"), F.col("positives")))
    start, end = _point(0, None, fpr=0.0, tpr=0.0), _point(F.col("n_thresholds") + 1, None, fpr=1.0, tpr=1.0)
    first, last = F.col("point_no") == 1, F.col("point_no") == F.col("n_thresholds")
    return table.select(*by, F.inline(F.when(first & last, F.array(start, point, end)).when(first, F.array(start, point))
                                      .when(last, F.array(point, end)).otherwise(F.array(point))))


def area_under_pr(table: DataFrame, anchor: str = "first", by: Sequence[str] = BY) -> DataFrame:
    """Trapezoid area under :func:`pr_curve`; not average precision."""
    tp, fp = F.col("tp"), F.col("fp")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    r, r0 = ratio(tp, F.col("positives")), ratio(tp0, F.col("positives"))
    p = _precision(tp, fp)
    p0 = F.when(F.col("point_no") == 1, _anchor_precision(anchor)).otherwise(_precision(tp0, fp0))
    return table.groupBy(*by).agg(F.sum((r - r0) * (p + p0) / 2).alias("area"))


def area_under_roc(table: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Trapezoid area under :func:`roc_curve`, closing segment to (1, 1) included."""
    return _roc_area(table, by)


def curve_areas(table: DataFrame, anchor: str = "first", by: Sequence[str] = BY) -> DataFrame:
    """Both curve areas (``auc_roc``, ``auc_pr``) from one pass over a threshold table."""
    roc = _roc_terms(table)
    tp, fp = F.col("tp"), F.col("fp")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    r, r0 = ratio(tp, F.col("positives")), ratio(tp0, F.col("positives"))
    p = _precision(tp, fp)
    p0 = F.when(F.col("point_no") == 1, _anchor_precision(anchor)).otherwise(_precision(tp0, fp0))
    return table.groupBy(*by).agg(F.sum(roc).alias("auc_roc"),
                                  F.sum((r - r0) * (p + p0) / 2).alias("auc_pr"))


def _roc_area(table: DataFrame, by: Sequence[str]) -> DataFrame:
    return table.groupBy(*by).agg(F.sum(_roc_terms(table)).alias("area"))


def _roc_terms(table: DataFrame) -> Column:
    """Each point's trapezoid back to the previous point, plus the closing segment at the last."""
    tp, fp = F.col("tp"), F.col("fp")
    P, N = F.col("positives"), F.col("negatives")
    x, y = ratio(fp, N), ratio(tp, P)
    x0, y0 = ratio(fp - F.col("neg"), N), ratio(tp - F.col("pos"), P)
    last_x = F.when(N > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    last_y = F.when(P > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    closing = F.when(F.col("point_no") == F.col("n_thresholds"), (1 - last_x) * (last_y + 1) / 2) \
        .otherwise(F.lit(0.0))
    return (x - x0) * (y + y0) / 2 + closing


def binned_area_under_roc(df: DataFrame, max_bins: int = 1000, by: Sequence[str] = BY,
                          score: str = "score") -> DataFrame:
    """Area under the ROC curve from at most ``max_bins`` thresholds per group.

    A group with at most ``max_bins`` distinct scores keeps every score, so its
    area is exact. Larger groups are cut at quantiles of their scored rows, so a
    score that many rows share ends a bin of its own, and the curve runs through the bins' ends: the per-bin table has at
    most ``max_bins`` rows per group whatever the size of the scored table.
    """
    by = list(by)
    counts = score_counts(df, by, score)
    fractions = [i / max_bins for i in range(1, max_bins)]
    distinct = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_distinct"))
    bounds = _labelled(df).where(F.col(score).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(F.col(score).cast("double"), fractions, 10 * max_bins).alias("_bounds")) \
        .withColumn("_coarse", with_bucket_index(F.col("_bounds")))
    keyed = counts.join(distinct.join(bounds, by), by).select(
        *by, "pos", "neg",
        F.when(F.col("_distinct") <= max_bins, F.col("threshold"))
        .otherwise(-_bucket_of("_bounds", "threshold").cast("double")).alias("_bin"))
    bins = keyed.groupBy(*by, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    ordered = Window.partitionBy(*by).orderBy(F.desc("_bin"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    table = bins.select(
        *by, "pos", "neg",
        F.row_number().over(ordered).alias("point_no"),
        F.sum("pos").over(running).alias("tp"), F.sum("neg").over(running).alias("fp"),
        F.sum("pos").over(whole).alias("positives"), F.sum("neg").over(whole).alias("negatives"),
        F.count(F.lit(1)).over(whole).alias("n_thresholds"))
    return _roc_area(table, by)
