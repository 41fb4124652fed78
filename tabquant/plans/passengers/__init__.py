"""Jobs over ``passengers``: ship passengers as an all-text CSV read would land them.

Missing values are empty strings (sometimes 'NA'), ``sex`` varies in case and
padding, and some rows repeat. The survival forest learns from pclass, sex,
age, sib_sp, parch and fare; missing numbers are filled with means learnt from
the training rows only, inside the pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabquant.operators import classifiers as clf
from tabquant.session import new_work_folder
from tabquant.sources.sinks import replace_parquet
from tabquant.sources.tables import read_table
from tabquant.sources.text import scan_csv_quoted

NUMERIC = ["pclass", "age", "sib_sp", "parch", "fare"]
CATEGORICAL = ["sex"]
KEY = "passenger_id"


def _number(c: str, t: str = "double") -> Column:
    """Trimmed text as a number; empty, 'NA' or unparsable text gives NULL."""
    return F.trim(F.col(c)).try_cast(t)


def _text(c: str) -> Column:
    """Trimmed text; empty or 'NA' gives NULL."""
    v = F.trim(F.col(c))
    return F.when((v == "") | (v == "NA"), F.lit(None).cast("string")).otherwise(v)


def passenger_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-text passenger rows cast to typed columns; empty and 'NA' become NULL, never an error."""
    p = read_table(spark, tables_dir, "passengers")
    return p.select(
        _number("passenger_id", "bigint").alias("passenger_id"),
        _number("survived", "int").alias("survived"),
        _number("pclass", "int").alias("pclass"),
        "name",
        F.lower(_text("sex")).alias("sex"),
        _number("age").alias("age"),
        _number("sib_sp", "int").alias("sib_sp"),
        _number("parch", "int").alias("parch"),
        "ticket",
        _number("fare").alias("fare"),
        _text("cabin").alias("cabin"),
        _text("embarked").alias("embarked"))


def _valid(passengers: DataFrame, folds: int, seed: int) -> DataFrame:
    """Rows with a 0/1 survival label, features prepared, and a seeded fold per passenger."""
    return passengers.where(F.col("survived").isin("0", "1")).select(
        KEY, F.col("survived").cast("double").alias("label"),
        *[_number(c).alias(c) for c in NUMERIC],
        F.lower(F.trim(F.col("sex"))).alias("sex"),
        clf.fold_of(KEY, folds, seed).alias("fold"))


def passenger_cross_validation(spark: SparkSession, tables_dir: str, folds: int = 3,
                               seed: int = 17, output: str | None = None) -> DataFrame:
    """Three-fold accuracy of the two-tree survival forest, then a refit on every valid row.

    For each fold the whole pipeline (category index, mean filling, forest) is
    fitted on the other folds and scored on the fold. Returns one row per fold
    and a ``mean`` row; stores the fold results and the refitted model.
    """
    output = output or new_work_folder(spark, "passenger_cross_validation")
    rows = _valid(read_table(spark, tables_dir, "passengers"), folds, seed)
    pipeline = clf.forest_pipeline(NUMERIC, CATEGORICAL, trees=2, depth=5, seed=seed)
    per_fold, model = clf.cross_validate(rows, pipeline, "fold", clf.pipeline_probability, folds,
                                         refit=True)
    stored = replace_parquet(per_fold, f"{output}/folds")
    mean = stored.agg(F.lit("mean").alias("fold"), F.lit(None).cast("bigint").alias("n_rows"),
                      F.avg("accuracy").alias("accuracy"))
    model.write().overwrite().save(f"{output}/model")
    return stored.unionByName(mean)


def passenger_forest_scoring(spark: SparkSession, tables_dir: str, seed: int = 17,
                             folder: str | None = None) -> DataFrame:
    """Fit the two-tree survival forest on every valid row, save it, and score every valid row."""
    folder = folder or new_work_folder(spark, "passenger_forest")
    rows = _valid(read_table(spark, tables_dir, "passengers"), 3, seed)
    model = clf.forest_pipeline(NUMERIC, CATEGORICAL, trees=2, depth=5, seed=seed).fit(rows)
    model.write().overwrite().save(folder)
    return clf.pipeline_probability(model, rows).select(KEY, "label", "probability", "prediction")


#: Trees and greatest depth of the forests compared by default.
FORESTS = ((2, 4), (2, 5), (5, 4), (5, 5))


def select_passenger_forest(spark: SparkSession, path: str, metric: str = "accuracy",
                            forests: Sequence[tuple[int, int]] = FORESTS, folds: int = 3, seed: int = 17,
                            output: str | None = None) -> DataFrame:
    """Choose a survival forest for the passengers in the header CSV files under ``path``.

    Every column is read as text and commas inside quoted names stay. Each of
    ``forests`` (trees, depth) is scored by ``metric`` on every fold after the whole
    pipeline, mean filling included, was fitted on the others. The best one is refitted
    on all valid rows and saved under ``<output>/model``. Returns the comparison, stored
    under ``<output>/candidates``: one row per forest, exactly one of them ``best``.
    """
    output = output or new_work_folder(spark, "passenger_selection")
    rows = _valid(scan_csv_quoted(spark, path, header=True), folds, seed)
    candidates = [clf.forest_pipeline(NUMERIC, CATEGORICAL, trees, depth, seed) for trees, depth in forests]
    means, best, model = clf.select_model(rows, candidates, "fold", clf.pipeline_probability, metric)
    model.write().overwrite().save(f"{output}/model")
    compared = [(*forest, metric, mean, i == best) for i, (forest, mean) in enumerate(zip(forests, means))]
    return replace_parquet(spark.createDataFrame(
        compared, "trees int, depth int, metric string, mean_metric double, best boolean"), f"{output}/candidates")
