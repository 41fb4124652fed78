"""Running sums over an order that no single task has to hold.

The rows are range-partitioned and sorted once, and numbered in that order. Each
run of neighbouring rows is summed by itself; the sums of the runs before it, one
small row per run, are then added. A window never holds more than one run, and
the number of runs follows the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabquant.sources.sinks import store_step

#: Rows of a run, as a power of two.
RUN_BITS = 16


def store_in_order(df: DataFrame, order: Sequence[str | Column], keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` (or its ``keep`` columns) stored with ``_row``, a number that rises in ``order``.

    The numbers have gaps. They are written down, since sorting again could cut
    the ranges elsewhere.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return store_step(rows.select(*(keep or df.columns), F.monotonically_increasing_id().alias("_row")), "ordered")


def running_sums(ordered: DataFrame, by: Sequence[str], values: Sequence[str], totals: bool = False,
                 run_bits: int = RUN_BITS) -> DataFrame:
    """Add ``<value>_upto``, the sum of each value over the group's rows up to and with this one.

    ``ordered`` comes from :func:`store_in_order`, sorted by ``by`` first. With
    ``totals``, ``<value>_total`` holds the whole group's sum. NULL values count
    as 0 and NULL groups are groups.
    """
    rows = ordered.withColumn("_run", F.shiftright("_row", run_bits))
    before = Window.partitionBy(*by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    sums = rows.groupBy(*by, "_run").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])
    earlier = sums.select(
        F.col("_run").alias("_of_run"), *[F.col(k).alias(f"_of_{k}") for k in by],
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values],
        *[F.sum(v).over(whole).alias(f"{v}_total") for v in values if totals])
    here = Window.partitionBy(*by, "_run").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[F.coalesce(F.sum(v).over(here), F.lit(0)).alias(f"_here_{v}") for v in values])
    same = [F.col("_run") == F.col("_of_run"), *[F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in by]]
    return local.join(earlier, reduce(and_, same)).select(
        *ordered.columns, *[(F.col(f"_before_{v}") + F.col(f"_here_{v}")).alias(f"{v}_upto") for v in values],
        *[f"{v}_total" for v in values if totals])
