"""Readers of text and delimited files.

Every reader is a Spark file scan, so a folder of files is read in parallel and
column choices made later prune what is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in a ``value`` column."""
    return spark.read.text(path)


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header; every column stays a string, nothing is inferred."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def scan_csv_inferred(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """A CSV file with a header and inferred types; ``null_value`` marks a missing value."""
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("nullValue", null_value).csv(path))


def positional_names(n: int) -> list[str]:
    """Names ``V1..Vn`` for columns known only by position."""
    return [f"V{i}" for i in range(1, n + 1)]


def scan_csv_headerless(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """A headerless CSV file with inferred types; columns are named ``V1..Vn`` by position."""
    df = (spark.read.option("header", "false").option("inferSchema", "true")
          .option("nullValue", null_value).csv(path))
    return df.toDF(*positional_names(len(df.columns)))


def scan_csv_quoted(spark: SparkSession, path: str, schema: StructType | None = None,
                    header: bool = False, fail_fast: bool = False) -> DataFrame:
    """A CSV file whose fields may hold commas inside double quotes.

    Quotes are removed and a doubled quote stands for one. With ``fail_fast`` a
    malformed record stops the scan instead of turning its fields to NULL.
    """
    reader = (spark.read.option("header", str(header).lower())
              .option("quote", '"').option("escape", '"')
              .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def string_schema(names: list[str]) -> StructType:
    """A schema of nullable string columns."""
    return StructType([StructField(n, StringType()) for n in names])
