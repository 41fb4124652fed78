"""Regular time series held as wide tables: time index, long form, standardised values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabquant.operators.running import RUN_BITS, running_sums, store_in_order


def positions(df: DataFrame, order: str, by: Sequence[str] = (), name: str = "position",
              run_bits: int = RUN_BITS) -> DataFrame:
    """Add each row's 1-based position in ``order`` (within each ``by`` group).

    Equal to ``row_number()`` over the order, without gathering a group into one
    task: positions are running counts over runs of the sorted rows. NULL keys
    come first, as in an ascending window.
    """
    ordered = store_in_order(df.withColumn("_one", F.lit(1)), [*by, order])
    return running_sums(ordered, by, ["_one"], run_bits=run_bits).select(
        *df.columns, F.col("_one_upto").cast("long").alias(name))


def time_index(df: DataFrame, order: str, start: float = 1950, frequency: float = 1,
               by: Sequence[str] = (), name: str = "time") -> DataFrame:
    """Give row i (from 1, in ``order``) the time ``start + (i - 1) / frequency``.

    The stored date is ignored: the index is positional, as for a regular
    series. Rows are numbered within each ``by`` group (see :func:`positions`).
    """
    numbered = positions(df, order, by, name="_position")
    return numbered.withColumn(name, F.lit(start) + (F.col("_position") - 1) / F.lit(frequency)) \
        .drop("_position")


def series_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """The value columns of a wide series table: every column not in ``exclude``."""
    return [c for c in df.columns if c not in set(exclude)]


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
            name: str = "series", value: str = "value") -> DataFrame:
    """One row per id and value column, NULL values kept."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), name, value)


def standardise_long(long: DataFrame, by: str = "series", value: str = "value",
                     out: str = "z", propagate_nulls: bool = False) -> DataFrame:
    """Add ``(value - mean) / sd`` within each ``by`` group.

    The moments are one row per group, joined back on the group key. A group
    whose sample deviation is zero or undefined gets NULL throughout. NULLs are
    skipped by default; with ``propagate_nulls`` a group holding any NULL value
    is NULL throughout.
    """
    moments = long.groupBy(by).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"),
                                   F.count_if(F.col(value).isNull()).alias("_nulls"))
    usable = F.col("_sd") > 0
    if propagate_nulls:
        usable = usable & (F.col("_nulls") == 0)
    z = F.when(usable, (F.col(value) - F.col("_mean")) / F.col("_sd"))
    return long.join(moments, by, "left").withColumn(out, z).drop("_mean", "_sd", "_nulls")


def series_moments(long: DataFrame, by: str = "series", value: str = "value") -> DataFrame:
    """Count, mean and sample standard deviation of each series' non-NULL values."""
    return long.groupBy(by).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                F.stddev_samp(value).alias("sd"))
