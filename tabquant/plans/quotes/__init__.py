"""Jobs over the ``daily_quotes`` table.

``daily_quotes`` holds daily bars as landed: repeats, restatements (same symbol
and date, later ``loaded_at``), late loads and NULL prices. The three-ticker jobs
take ``symbols``; left out, they compare the tickers whose data runs latest,
busiest first (see :func:`tabquant.operators.quotes.pick_symbols`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabquant.operators import classifiers as clf
from tabquant.operators import metrics, trends
from tabquant.operators import quotes as ops
from tabquant.session import new_work_folder, run_concurrently
from tabquant.sources.keyed import append_new_keys, create_table_if_absent, keep_first, unique_table_name
from tabquant.sources.sinks import replace_parquet, store_step, write_parquet
from tabquant.sources.tables import read_table

QUOTE_KEY = ("symbol", "dt")


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_quotes")


def _symbols(quotes: DataFrame, symbols: Sequence[str] | None) -> list[str | None]:
    chosen = list(symbols) if symbols else ops.pick_symbols(quotes, 3)
    named = [s for s in chosen if s is not None]
    if len(set(named)) != len(named):
        raise ValueError(f"symbols must be distinct: {chosen}")
    return chosen


def large_moves(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    """Daily quotes whose close differs from the open by more than ``threshold``."""
    return ops.large_moves(_quotes(spark, tables_dir), threshold)


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily quote with its exact open-to-close percentage change at five decimals."""
    return ops.with_percent_change(_quotes(spark, tables_dir))


def max_change_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest open-to-close percentage change of each ticker."""
    return ops.max_change_per_symbol(ops.with_percent_change(_quotes(spark, tables_dir)))


def rows_at_max_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's dates whose percentage change equals its largest, ties kept."""
    return ops.rows_at_max_change(ops.with_percent_change(_quotes(spark, tables_dir)))


def top_twenty_moves(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` largest open-to-close percentage moves across all tickers and dates."""
    return ops.top_moves(ops.with_percent_change(_quotes(spark, tables_dir)), n)


def align_closes(spark: SparkSession, tables_dir: str,
                 symbols: Sequence[str] | None = None) -> DataFrame:
    """Closes of three tickers lined up on the dates all three traded."""
    quotes = _quotes(spark, tables_dir)
    return ops.align_closes(quotes, _symbols(quotes, symbols))


def yearly_average_closes(spark: SparkSession, tables_dir: str,
                          symbols: Sequence[str] | None = None) -> DataFrame:
    """Mean close of each of three tickers per year over their shared trading dates."""
    return ops.yearly_average(align_closes(spark, tables_dir, symbols))


def yearly_greatest_average(spark: SparkSession, tables_dir: str,
                            symbols: Sequence[str] | None = None) -> DataFrame:
    """Per year, the greatest of the three tickers' yearly mean closes, as a price."""
    return ops.yearly_greatest(yearly_average_closes(spark, tables_dir, symbols))


def yearly_best_symbol(spark: SparkSession, tables_dir: str,
                       symbols: Sequence[str] | None = None) -> DataFrame:
    """Per year, which of three tickers had the highest mean close on shared dates."""
    quotes = _quotes(spark, tables_dir)
    chosen = _symbols(quotes, symbols)
    yearly = ops.yearly_average(ops.align_closes(quotes, chosen))
    return ops.yearly_best_symbol(yearly, chosen)


def yearly_average_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, high and low close and trading days per ticker and year, all tickers."""
    return ops.yearly_stats_by_symbol(_quotes(spark, tables_dir))


def quote_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote keys restated with a different close: what the first-load-wins table keeps out."""
    return ops.restatements(_quotes(spark, tables_dir))


def store_aligned_closes(spark: SparkSession, tables_dir: str,
                         symbols: Sequence[str] | None = None,
                         target: str | None = None) -> DataFrame:
    """Write three tickers' aligned closes to a Parquet folder, replacing it, and read it back."""
    target = target or new_work_folder(spark, "aligned_closes")
    return replace_parquet(align_closes(spark, tables_dir, symbols), target)


def quote_key_merge(spark: SparkSession, tables_dir: str, table: str | None = None,
                    location: str | None = None, partition_by: Sequence[str] = (),
                    buckets: int | None = None) -> DataFrame:
    """Merge quote loads into a table keyed by (symbol, dt); a stored key is never replaced.

    Within the loads the earliest ``loaded_at`` of a key wins, so restatements
    never displace the first load. Rerunning with loads already applied appends
    nothing. With ``partition_by=["dt"]`` the table is stored by date and each
    append compares only with the dates it brings. With ``buckets`` it is stored in
    as many buckets of the key, and appends leave the stored rows in place; a new
    folder without partitions gets two for each core.
    """
    quotes = _quotes(spark, tables_dir)
    if buckets is None:
        buckets = 0 if location or partition_by else 2 * spark.sparkContext.defaultParallelism
    location = location or new_work_folder(spark, "quote_keyed")
    table = table or unique_table_name("quote_keyed", location)
    create_table_if_absent(spark, table, quotes.schema, location, partition_by, QUOTE_KEY, buckets)
    append_new_keys(spark, quotes, table, QUOTE_KEY, ["loaded_at"],
                    prune_by=partition_by[0] if partition_by else None)
    return spark.table(table).select(*quotes.columns)


def yearly_return_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all tickers in each year by the return from their first to their last close.

    Returns compare companies of any price level, where mean closes favour dear shares.
    The first load of each (symbol, dt) counts, as in the keyed quote table.
    """
    return ops.yearly_returns(_first_closes(spark, tables_dir))


def _first_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    loads = _quotes(spark, tables_dir).select(*QUOTE_KEY, "close", "loaded_at")
    return keep_first(loads, QUOTE_KEY, ["loaded_at"])


def moving_average_trades(spark: SparkSession, tables_dir: str, short: int = 20, long: int = 50) -> DataFrame:
    """Backtest a trend rule: hold every ticker while its short moving average is above its long one.

    One row per holding period with its return. Later loads of a stored date change nothing.
    """
    return trends.moving_average_trades(trends.usable_closes(_first_closes(spark, tables_dir)), short, long)


def symbol_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's yearly volatility, dependence on the market and worst fall from a peak."""
    return trends.yearly_risk(trends.usable_closes(_first_closes(spark, tables_dir)))


def quote_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trading sessions that each ticker lacks, which drop out of every comparison with it."""
    return trends.session_gaps(_quotes(spark, tables_dir).select(*QUOTE_KEY).distinct())


def next_close_direction(spark: SparkSession, tables_dir: str, output: str | None = None,
                         changes: int = 5, train_percent: int = 70) -> DataFrame:
    """Forecast from the latest daily changes whether the next close is higher, on later dates only.

    Logistic regression without intercept learns from cases whose outcome was known by a
    cutoff date and is tested on all cases after it. Stores the test ``predictions``, their
    ``accuracy`` and ``confusion_matrix`` under ``output`` and returns the predictions.
    With nothing to learn from, every probability is one half.
    """
    output = output or new_work_folder(spark, "next_close_direction")
    features = [f"change_{i}" for i in range(1, changes + 1)]
    closes = trends.usable_closes(_first_closes(spark, tables_dir))
    cases = clf.assemble(store_step(trends.next_close_cases(closes, changes), "next-close-cases"), features)
    cutoff = F.lit(trends.cutoff_date(cases, train_percent).first().cutoff).cast("date")
    known, later = cases.where(F.col("next_dt") <= cutoff), cases.where(F.col("dt") > cutoff)
    if known.isEmpty():
        scored = later.withColumns({"probability": F.lit(0.5), "prediction": F.lit(1.0)})
    else:
        scored = clf.logistic_probability(clf.logistic_fit(known), later)
    stored = replace_parquet(scored.select(*QUOTE_KEY, "label", "probability", "prediction"), f"{output}/predictions")
    single = stored.withColumn("model", F.lit("next_close"))
    run_concurrently([lambda: write_parquet(metrics.accuracy(single), f"{output}/accuracy"),
                      lambda: write_parquet(metrics.confusion_matrix(single), f"{output}/confusion_matrix")])
    return stored
