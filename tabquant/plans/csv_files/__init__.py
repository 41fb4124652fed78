"""Jobs over header CSV files of any content."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabquant.operators.profiles import profile_columns
from tabquant.sources.text import scan_csv_quoted


def profile_csv_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Describe every column of header CSV files, given as names and paths.

    Types come from all fields, not from a sample, so that no later read with them can
    fail; 'NA' and blank fields are missing.
    """
    return profile_columns({name: scan_csv_quoted(spark, path, header=True) for name, path in paths.items()})
