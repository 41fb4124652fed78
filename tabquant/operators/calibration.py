"""Turning classifier scores into probabilities that can be compared between models."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabquant.session import run_concurrently
from tabquant.sources.sinks import store_step


def calibrated_scores(scored: DataFrame) -> DataFrame:
    """Every distinct score of each model with its observed and its calibrated rate of positives.

    The calibrated rate never falls as the score rises and is otherwise as close to the
    labels as can be (isotonic regression). Rows are first counted per score, so the fit
    sees each score once. A fitted model is a list of steps; as the labels are 0 or 1,
    n rows can have no more than about n^(2/3) of them. Rows without label or score don't count.
    """
    counts = store_step(scored.where("label IS NOT NULL AND score IS NOT NULL").groupBy("model", "score").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_positive")), "score-counts")
    rates = counts.withColumn("observed_rate", F.col("n_positive") / F.col("n"))
    regression = IsotonicRegression(featuresCol="score", labelCol="observed_rate", weightCol="n",
                                    predictionCol="calibrated")
    parts = [rates.where(F.col("model").eqNullSafe(row.model)) for row in rates.select("model").distinct().collect()]
    models = run_concurrently([lambda part=part: regression.fit(part) for part in parts])
    if not parts:
        return rates.withColumn("calibrated", F.col("observed_rate"))
    return reduce(DataFrame.unionByName, [model.transform(part) for model, part in zip(models, parts)])
