"""Wide-table steps: positional column choice, grouped means, column moments, z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_positions(df: DataFrame, positions: Sequence[int], prefix: str = "V") -> DataFrame:
    """Columns by 1-based position, named ``V<position>``; a repeated position gets ``_1``, ``_2``."""
    seen: dict[int, int] = {}
    cols = []
    for p in positions:
        name = f"{prefix}{p}"
        if p in seen:
            name = f"{name}_{seen[p]}"
        seen[p] = seen.get(p, 0) + 1
        cols.append(F.col(f"`{df.columns[p - 1]}`").alias(name))
    return df.select(*cols)


def positional(df: DataFrame, prefix: str = "V") -> DataFrame:
    """Rename every column to ``V1..Vn`` by position, as a headerless read names them."""
    return df.toDF(*[f"{prefix}{i}" for i in range(1, len(df.columns) + 1)])


def drop_named(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns by name; absent names are ignored."""
    return df.drop(*names)


def drop_leading(df: DataFrame, n: int = 1) -> DataFrame:
    """All columns but the first ``n``."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[n:]])


def present_key(c: str) -> Column:
    """A grouping key that is neither NULL nor the empty string."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def complete_group_means(df: DataFrame, key: str, measures: Sequence[str],
                         mean_names: Sequence[str] | None = None) -> DataFrame:
    """Means of ``measures`` per ``key`` over rows where the key and every measure are present.

    A row missing any one measure counts for none of them, as a formula-style
    aggregate does. Keys are compared exactly as stored. The grouped mean
    combines map-side, so a dominant key is folded within each task.
    """
    mean_names = list(mean_names or [f"mean_{m}" for m in measures])
    complete = present_key(key)
    for m in measures:
        complete = complete & F.col(m).isNotNull()
    return (df.where(complete).groupBy(key)
            .agg(*[F.avg(m).alias(name) for m, name in zip(measures, mean_names)],
                 F.count(F.lit(1)).alias("n")))


def column_moments(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Count, mean and sample standard deviation of each column's non-NULL values, one row each.

    All columns are summarised by a single aggregate over one scan; ``sd`` is
    NULL when fewer than two values exist.
    """
    stats = []
    for c in cols:
        stats += [F.count(c).alias(f"n__{c}"), F.avg(c).cast("double").alias(f"mean__{c}"),
                  F.stddev_samp(c).cast("double").alias(f"sd__{c}")]
    wide = df.agg(*stats)
    rows = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"n__{c}").alias("n"),
                              F.col(f"mean__{c}").alias("mean"), F.col(f"sd__{c}").alias("sd"))
                     for c in cols])
    return wide.select(F.inline(rows))


def zscore_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str],
                   prefix: str = "z_", propagate_nulls: bool = False) -> DataFrame:
    """``(x - mean) / sd`` for each column against the whole table.

    The moments are one aggregate row fetched first, then applied as literals:
    the scoring pass is a plain projection with no join. A z value is NULL where
    the value is NULL or the deviation is zero or undefined. By default NULLs
    are skipped when taking the moments; with ``propagate_nulls`` a column
    holding any NULL is NULL throughout, as in tools where one missing value
    makes the mean missing.
    """
    moments = column_moments(df, cols).collect()
    by_col = {r["column_name"]: r for r in moments}
    total = df.count() if propagate_nulls else None
    out = [F.col(k) for k in keep]
    for c in cols:
        mean, sd = by_col[c]["mean"], by_col[c]["sd"]
        incomplete = propagate_nulls and by_col[c]["n"] != total
        if mean is None or not sd or incomplete:
            out.append(F.lit(None).cast("double").alias(f"{prefix}{c}"))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"{prefix}{c}"))
    return df.select(*out)
