"""Classifiers on Spark ML: features, seeded splits, naive Bayes, forests, logistic regression.

Fitting runs on Spark ML's distributed estimators; this module prepares their
input, reads their parameters back as rows and turns their outputs into plain
columns (``vector_to_array``), so results hold no vector types.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel, NaiveBayes,
                                       NaiveBayesModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabquant.functions.columns import seeded_bucket
from tabquant.operators.metrics import weighted_metrics
from tabquant.session import run_concurrently

SPLIT_BUCKETS = 10_000


def labelled_points(df: DataFrame, label: str, features: Sequence[str], key: str) -> DataFrame:
    """``(key, label, features...)`` rows with every feature present, as doubles."""
    complete = df
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    return complete.select(key, F.col(label).cast("double").alias("label"),
                           *[F.col(f).cast("double").alias(f) for f in features])


def feature_array(features: Sequence[str]) -> Column:
    """The features as one dense ``ARRAY<DOUBLE>``, in order, unscaled."""
    return F.array(*[F.col(f).cast("double") for f in features])


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add a dense feature vector for Spark ML."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def split_flag(key: str, train: float = 0.7, seed: int = 17) -> Column:
    """``is_train``: a seeded pseudo-random draw on ``key`` with probability ``train``.

    Rows sharing a key always fall together, and the draw depends only on the
    key and seed, never on partitioning or row order.
    """
    return seeded_bucket(key, seed, SPLIT_BUCKETS) < F.lit(int(round(train * SPLIT_BUCKETS)))


def fold_of(key: str, folds: int = 3, seed: int = 17) -> Column:
    """A seeded fold number in ``[0, folds)`` on ``key``."""
    return seeded_bucket(key, f"fold-{seed}", folds).cast("int")


# ---------------------------------------------------------------- naive Bayes

def naive_bayes_fit(train: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Multinomial naive Bayes on raw (non-negative) features with additive smoothing."""
    return NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features",
                      labelCol="label").fit(train)


def naive_bayes_parameters(spark: SparkSession, model: NaiveBayesModel,
                           features: Sequence[str]) -> DataFrame:
    """Log priors and log feature weights as ``(class, term, log_value)`` rows."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = []
    for c in range(len(pi)):
        rows.append((float(c), "prior", float(pi[c])))
        rows += [(float(c), f, float(theta[c][j])) for j, f in enumerate(features)]
    schema = StructType([StructField("class", DoubleType()), StructField("term", StringType()),
                         StructField("log_value", DoubleType())])
    return spark.createDataFrame(rows, schema)


def naive_bayes_log_odds(model: NaiveBayesModel, points: DataFrame) -> DataFrame:
    """Add ``log_odds`` (class 1 minus class 0 joint log-likelihood) and ``prediction``.

    A zero log-odds predicts class 0.
    """
    scored = model.setPredictionCol("_nb_prediction").setProbabilityCol("") \
        .setRawPredictionCol("_raw").transform(points)
    raw = vector_to_array("_raw")
    log_odds = raw[1] - raw[0]
    return scored.withColumn("log_odds", log_odds) \
        .withColumn("prediction", (F.col("log_odds") > 0).cast("double")) \
        .drop("_raw", "_nb_prediction")


# ---------------------------------------------------------------- forests

def forest_fit(train: DataFrame, trees: int = 5, depth: int = 4, bins: int = 32,
               seed: int = 17) -> RandomForestClassificationModel:
    """A gini random forest with ``auto`` feature subsets; all features continuous."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=bins, impurity="gini",
                                  featureSubsetStrategy="auto", seed=seed,
                                  featuresCol="features", labelCol="label").fit(train)


def forest_votes(model: RandomForestClassificationModel, points: DataFrame) -> DataFrame:
    """Add ``votes`` (trees predicting class 1) and the majority ``prediction``.

    Each tree scores the rows in turn; a tie in the vote goes to class 0.
    """
    scored, names = points, []
    for i, tree in enumerate(model.trees):
        name = f"_vote_{i}"
        scored = tree.setPredictionCol(name).setRawPredictionCol("").setProbabilityCol("") \
            .transform(scored)
        names.append(name)
    votes = sum((F.col(n) for n in names), F.lit(0.0)).cast("int")
    majority = F.lit(len(names) // 2 + 1)
    return scored.withColumn("votes", votes) \
        .withColumn("prediction", (F.col("votes") >= majority).cast("double")).drop(*names)


def forest_soft(model: RandomForestClassificationModel, points: DataFrame) -> DataFrame:
    """Add ``probability`` (trees' mean class-1 probability) and ``soft_prediction``."""
    scored = model.setPredictionCol("_rf_prediction").setRawPredictionCol("") \
        .setProbabilityCol("_prob").transform(points)
    return scored.withColumn("probability", vector_to_array("_prob")[1]) \
        .withColumn("soft_prediction", (F.col("probability") > 0.5).cast("double")) \
        .drop("_prob", "_rf_prediction")


# ---------------------------------------------------------------- logistic regression

def logistic_fit(train: DataFrame, reg: float = 0.0, intercept: bool = False,
                 max_iter: int = 500, tol: float = 1e-10, weight: str = "") -> LogisticRegressionModel:
    """Binomial logistic regression with an optional L2 penalty on the raw weights.

    The objective is the mean log-loss plus ``reg / 2`` times the squared weight
    length. The penalty applies to the weights as given (no standardisation of
    the penalty), and the solver runs to a tight tolerance so the weights reach
    the optimum, not just the solver's default stop. With ``weight``, that column says how often a row counts.
    """
    return LogisticRegression(weightCol=weight, regParam=reg, elasticNetParam=0.0, fitIntercept=intercept,
                              standardization=False, maxIter=max_iter, tol=tol,
                              family="binomial", featuresCol="features",
                              labelCol="label").fit(train)


def logistic_weights(spark: SparkSession, model: LogisticRegressionModel,
                     features: Sequence[str]) -> DataFrame:
    """The fitted weights as ``(feature, weight)`` rows."""
    w = model.coefficients.toArray()
    return spark.createDataFrame([(f, float(w[j])) for j, f in enumerate(features)],
                                 "feature string, weight double")


def logistic_probability(model: LogisticRegressionModel, points: DataFrame,
                         cutoff: float = 0.5) -> DataFrame:
    """Add ``probability`` of class 1 and ``prediction`` (probability >= cutoff gives 1)."""
    scored = model.setPredictionCol("_lr_prediction").setRawPredictionCol("") \
        .setProbabilityCol("_prob").transform(points)
    return scored.withColumn("probability", vector_to_array("_prob")[1]) \
        .withColumn("prediction", (F.col("probability") >= F.lit(cutoff)).cast("double")) \
        .drop("_prob", "_lr_prediction")


# ---------------------------------------------------------------- pipelines

def forest_pipeline(numeric: Sequence[str], categorical: Sequence[str], trees: int = 2,
                    depth: int = 5, seed: int = 17) -> Pipeline:
    """Index categories, fill missing numbers with training means, assemble, fit a forest.

    Every fitted stage learns from the rows the pipeline is fitted on only, so
    inside cross-validation nothing is learnt from the held-out fold.
    """
    indexed = [f"{c}_index" for c in categorical]
    filled = [f"{c}_filled" for c in numeric]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        Imputer(inputCols=list(numeric), outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=indexed + filled, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features",
                               labelCol="label", probabilityCol="_prob",
                               rawPredictionCol="_raw", predictionCol="_prediction"),
    ])


def pipeline_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` of class 1 and ``prediction`` (probability > 0.5 gives 1)."""
    scored = model.transform(rows)
    return scored.withColumn("probability", vector_to_array("_prob")[1]) \
        .withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def fit_concurrently(fits: Sequence[Callable[[], object]], parallelism: int) -> list:
    """Run independent model fits as concurrent Spark jobs, as a parallel model search does."""
    return run_concurrently(fits, parallelism)


def cross_validate(rows: DataFrame, estimator: Estimator, fold_col: str,
                   score: Callable[[object, DataFrame], DataFrame], folds: int,
                   parallelism: int = 4, refit: bool = False):
    """Per-fold held-out accuracy: fit on the other folds, score the fold.

    ``score(model, rows)`` must add a ``prediction`` column. The rows are
    persisted (memory, spilling to disk) for the repeated fits and released
    before returning; folds are fitted ``parallelism`` at a time. The result is
    a small DataFrame of one row per fold: ``fold`` (text), ``n_rows`` and
    ``accuracy``. Every fitted stage of the estimator sees only the training
    folds. With ``refit`` the estimator is also fitted on all rows, alongside
    the folds, and ``(per_fold, model)`` is returned.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = [lambda k=k: estimator.fit(rows.where(F.col(fold_col) != k)) for k in range(folds)]
        if refit:
            fits.append(lambda: estimator.fit(rows))
        models = fit_concurrently(fits, parallelism)
        results = []
        for k, model in enumerate(models[:folds]):
            scored = score(model, rows.where(F.col(fold_col) == k))
            results.append(scored.agg(
                F.lit(str(k)).alias("fold"), F.count(F.lit(1)).alias("n_rows"),
                F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))
        per_fold = reduce(DataFrame.unionByName, results)
        per_fold = per_fold.sparkSession.createDataFrame(per_fold.collect(), per_fold.schema)
        return (per_fold, models[folds]) if refit else per_fold
    finally:
        rows.unpersist()


#: What a candidate can be chosen by, and the column of :func:`weighted_metrics` that holds it.
SELECTION_METRICS = {"accuracy": "accuracy", "f1": "weighted_f1", "weightedPrecision": "weighted_precision",
                     "weightedRecall": "weighted_recall"}


def select_model(rows: DataFrame, candidates: Sequence[Estimator], fold_col: str,
                 score: Callable[[object, DataFrame], DataFrame], metric: str = "accuracy",
                 parallelism: int = 4) -> tuple[list[float], int, object]:
    """Compare estimators on shared folds and fit the best one on all rows.

    Every candidate is fitted on the rows outside a fold and scored on the fold,
    for each fold; all held-out predictions are evaluated in one job. Returns each
    candidate's plain mean of its fold values, the number of the best candidate (the
    first of equals) and that candidate fitted on all ``rows``. Folds without rows
    don't count. ``metric`` is one of :data:`SELECTION_METRICS`.
    """
    if metric not in SELECTION_METRICS:
        raise ValueError(f"metric must be one of {sorted(SELECTION_METRICS)}")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        held_out = [r[0] for r in rows.select(fold_col).distinct().collect()]
        if len(held_out) < 2:
            raise ValueError("at least two folds must have rows")
        pairs = [(c, k) for c in range(len(candidates)) for k in sorted(held_out)]
        models = run_concurrently([lambda c=c, k=k: candidates[c].fit(rows.where(F.col(fold_col) != k))
                                   for c, k in pairs], parallelism)
        scored = [score(model, rows.where(F.col(fold_col) == k)).select(
            F.lit(c).alias("candidate"), F.lit(k).alias("fold"), "label", "prediction")
            for (c, k), model in zip(pairs, models)]
        values = weighted_metrics(reduce(DataFrame.unionByName, scored), ["candidate", "fold"]).groupBy("candidate").agg(
            F.avg(SELECTION_METRICS[metric])).collect()
        means = [mean for _, mean in sorted(map(tuple, values))]
        best = max(range(len(means)), key=lambda c: (means[c], -c))
        return means, best, candidates[best].fit(rows)
    finally:
        rows.unpersist()
