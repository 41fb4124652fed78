"""Daily quote analytics: large moves, percentage changes, aligned closes, yearly means.

Quotes are one long table keyed by ``symbol`` and ``dt`` rather than a table per
ticker, so filters on a symbol reach the Parquet scan and a store partitioned or
sorted by symbol is pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabquant.functions.columns import abs_move_above, exact_price, percent_change, signed_return

MOVE_COLUMNS = ["symbol", "dt", "open", "high", "low", "close", "volume"]


def large_moves(quotes: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Rows whose close differs from the open by more than ``threshold``, strictly.

    Prices are compared at four decimals in exact arithmetic; rows with a NULL
    open or close fail the test. Repeated rows stay repeated.
    """
    return quotes.where(abs_move_above("open", "close", threshold)).select(*MOVE_COLUMNS)


def with_percent_change(quotes: DataFrame) -> DataFrame:
    """Every row with exact five-decimal ``open`` and ``close`` and its ``pct_change``."""
    return quotes.select(
        "symbol", "dt", "loaded_at",
        exact_price("open").alias("open"),
        exact_price("close").alias("close"),
        percent_change("open", "close").alias("pct_change"))


def max_change_per_symbol(changes: DataFrame) -> DataFrame:
    """Largest non-NULL ``pct_change`` per symbol; NULL for a symbol without one.

    A plain aggregate: partial maxima are combined map-side, so a symbol holding
    a large share of the rows costs no more than any other.
    """
    return changes.groupBy("symbol").agg(F.max("pct_change").alias("max_pct_change"))


def rows_at_max_change(changes: DataFrame, key: Sequence[str] = ("symbol", "dt")) -> DataFrame:
    """Each symbol's rows whose ``pct_change`` equals its maximum, one per ``key``, ties kept.

    The maxima are one row per symbol; a semi-join against them (broadcast by
    adaptive execution when small) avoids a window that would gather each
    symbol's rows into a single task.
    """
    valid = changes.where(F.col("pct_change").isNotNull())
    maxima = valid.groupBy("symbol").agg(F.max("pct_change").alias("pct_change"))
    hits = valid.join(maxima, ["symbol", "pct_change"], "left_semi")
    return hits.select(*key, "pct_change").dropDuplicates(list(key))


def top_moves(changes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest distinct ``(symbol, dt, pct_change)`` moves, numbered from 1.

    Ordered by change descending, then symbol and date ascending. Only rows at or
    above the ``n``-th largest distinct change can be among them, so just those are
    de-duplicated; finding that change shuffles a single, pre-aggregated column.
    """
    order = [F.desc("pct_change"), F.asc("symbol"), F.asc("dt")]
    rows = changes.where(F.col("pct_change").isNotNull()).select("symbol", "dt", "pct_change")
    largest = rows.select("pct_change").distinct().orderBy(F.desc("pct_change")).limit(n)
    high = rows.where(F.col("pct_change") >= largest.agg(F.min("pct_change")).scalar())
    top = high.distinct().orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "symbol", "dt", "pct_change")


def pick_symbols(quotes: DataFrame, n: int = 3) -> list[str | None]:
    """A default choice of ``n`` tickers to compare: those whose data runs latest, busiest first.

    Symbols are ordered by their last date descending, then row count
    descending, then name. Only one summary row per symbol is aggregated and
    just ``n`` names reach the driver. With fewer than ``n`` symbols the list
    is padded with None, which matches no row, so a comparison comes out empty.
    """
    per_symbol = quotes.groupBy("symbol").agg(F.max("dt").alias("last_dt"),
                                              F.count(F.lit(1)).alias("n_rows"))
    chosen = (per_symbol.orderBy(F.desc("last_dt"), F.desc("n_rows"), F.asc("symbol"))
              .limit(n).collect())
    symbols = [row["symbol"] for row in chosen]
    return symbols + [None] * (n - len(symbols))


def align_closes(quotes: DataFrame, symbols: Sequence[str], on: str = "dt",
                 value: str = "close") -> DataFrame:
    """Inner equi-join on ``on`` of the given symbols' rows: one ``value_i`` column per symbol.

    A date survives only if every symbol has a row on it; several rows of one
    symbol on a date multiply, as a join does. NULL values are carried. Each side
    is a scan with the symbol filter pushed into Parquet.
    """
    sides = [quotes.where(F.col("symbol") == F.lit(s))
             .select(F.col(on), F.col(value).alias(f"{value}_{i}"))
             for i, s in enumerate(symbols, start=1)]
    aligned = sides[0]
    for side in sides[1:]:
        aligned = aligned.join(side, on, "inner")
    return aligned.select(on, *[f"{value}_{i}" for i in range(1, len(symbols) + 1)])


def yearly_average(aligned: DataFrame, n: int = 3, on: str = "dt",
                   value: str = "close") -> DataFrame:
    """Mean of each ``value_i`` per calendar year of ``on``, NULLs skipped."""
    return (aligned.groupBy(F.year(on).cast("int").alias("year"))
            .agg(*[F.avg(f"{value}_{i}").alias(f"avg_{i}") for i in range(1, n + 1)]))


def yearly_greatest(yearly: DataFrame, n: int = 3) -> DataFrame:
    """The largest of the yearly means as a price, skipping NULL."""
    return yearly.select("year", F.greatest(*[F.col(f"avg_{i}") for i in range(1, n + 1)])
                         .alias("best_avg"))


def yearly_best_symbol(yearly: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Rows of ``(year, symbol, avg_close)`` whose mean equals the year's greatest; ties kept."""
    slots = [f"avg_{i}" for i in range(1, len(symbols) + 1)]
    names = F.create_map(*[F.lit(x) for slot, s in zip(slots, symbols) for x in (slot, s)])
    long = (yearly.withColumn("best_avg", F.greatest(*[F.col(s) for s in slots]))
            .unpivot(["year", "best_avg"], slots, "slot", "avg_close"))
    return (long.where(F.col("avg_close") == F.col("best_avg"))
            .select("year", F.element_at(names, F.col("slot")).alias("symbol"), "avg_close"))


def yearly_stats_by_symbol(quotes: DataFrame) -> DataFrame:
    """Per symbol and year: distinct trading dates and mean, high and low close."""
    return (quotes.groupBy("symbol", F.year("dt").cast("int").alias("year"))
            .agg(F.count_distinct("dt").alias("n_days"),
                 F.avg("close").alias("avg_close"),
                 F.max("close").alias("max_close"),
                 F.min("close").alias("min_close")))


def restatements(quotes: DataFrame) -> DataFrame:
    """Keys loaded more than once with different closes: first and latest loaded close.

    One row per (symbol, dt) whose non-NULL closes differ across loads:
    ``first_close`` and ``latest_close`` are the closes of the earliest and
    latest ``loaded_at``; ``n_loads`` counts distinct load times (exact repeats
    are one load); ``days_between`` is the time from first to latest load in
    days. A grouped aggregate, combined map-side, so a hot key costs no more
    than any other.
    """
    loads = quotes.groupBy("symbol", "dt").agg(
        F.min_by("close", "loaded_at").alias("first_close"),
        F.max_by("close", "loaded_at").alias("latest_close"),
        F.count_distinct("loaded_at").alias("n_loads"),
        ((F.unix_timestamp(F.max("loaded_at")) - F.unix_timestamp(F.min("loaded_at"))) / 86400.0)
        .alias("days_between"),
        F.min("close").alias("_low"), F.max("close").alias("_high"))
    return loads.where(F.col("_low") < F.col("_high")).drop("_low", "_high")


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """One price bar per symbol and ``month`` (its first day) from one quote per date.

    The open is that of the earliest date with one, the close that of the latest; NULLs
    are skipped everywhere. All values combine map-side.
    """
    at = lambda c: F.when(F.col(c).isNotNull(), F.col("dt"))
    return quotes.groupBy("symbol", "month").agg(
        F.count("dt").alias("n_days"), F.min_by("open", at("open")).alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", at("close")).alias("close"), F.sum("volume").alias("volume"))


def yearly_returns(quotes: DataFrame) -> DataFrame:
    """Each symbol's return from its first to its last close of every year, ranked within the year.

    ``quotes`` has one row per (symbol, dt); dates without a close don't count. Equal
    returns share a rank; a return that can't be told, from a first close of 0, has none.
    """
    closes = quotes.select("symbol", "dt", F.year("dt").alias("year"), exact_price("close").alias("close")) \
        .where(F.col("close").isNotNull())
    ends = closes.groupBy("symbol", "year").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.min_by("close", "dt").alias("first_close"), F.max_by("close", "dt").alias("last_close"))
    told = ends.withColumn("return_pct", signed_return(F.col("first_close"), F.col("last_close")))
    # a year has one row per symbol by now
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc_nulls_last("return_pct")))
    return told.select("symbol", "year", "first_dt", "last_dt", "first_close", "last_close", "return_pct",
                       F.when(F.col("return_pct").isNotNull(), rank).alias("rank_no"))
