"""Jobs over ``gdp_wide``: a yearly table with one column per series.

The first column is the year and ``x`` is an empty trailing column a header
read leaves behind; every other column is a series. Series may miss years and
one may be constant, so moments skip NULLs and a zero deviation gives NULL
instead of a division error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabquant.operators import frames, series
from tabquant.sources.tables import read_table

NOT_SERIES = ("year", "x")


def _gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gdp_wide")


def _long(gdp: DataFrame) -> DataFrame:
    return series.to_long(gdp, ["year"], series.series_columns(gdp, NOT_SERIES))


def gdp_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of each series."""
    return series.series_moments(_long(_gdp(spark, tables_dir)))


def gdp_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series standardised to zero mean and unit sample deviation, year by year."""
    z = series.standardise_long(_long(_gdp(spark, tables_dir)))
    return z.select("year", "series", "z")


def gdp_time_index(spark: SparkSession, tables_dir: str, start: float = 1950,
                   frequency: float = 1) -> DataFrame:
    """A regular time index by row position in year order, starting at ``start``."""
    indexed = series.time_index(_gdp(spark, tables_dir).select("year"), "year", start, frequency)
    return indexed.select("year", F.col("time").cast("double").alias("time"))


def _timed_long(spark: SparkSession, tables_dir: str, start: int = 1950) -> DataFrame:
    """Series in long form on an integer time axis from ``start`` by row position.

    Drops ``x`` by name and the first column by position, as the chart data
    does, and keeps every other series.
    """
    gdp = _gdp(spark, tables_dir)
    timed = series.time_index(gdp, gdp.columns[0], start, 1).withColumn(
        "time", F.col("time").cast("int"))
    values = frames.drop_leading(frames.drop_named(gdp, "x"), 1).columns
    return series.to_long(timed, ["time"], values)


def gdp_series_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw series in long form on one time axis: the data behind the raw chart."""
    return _timed_long(spark, tables_dir)


def gdp_series_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised series in long form on one time axis, every series kept."""
    z = series.standardise_long(_timed_long(spark, tables_dir), out="scaled")
    return z.select("time", "series", "scaled")


def gdp_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart-ready long series, raw and standardised, on a time axis starting in 1950."""
    z = series.standardise_long(_timed_long(spark, tables_dir), out="scaled")
    return z.select("time", "series", "value", "scaled")
