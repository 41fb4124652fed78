"""Shared pieces of the text operators: what a word is, and stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabquant.session import new_work_folder

#: Words are runs of anything but the six ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; none for null or blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def stored(df: DataFrame, step: str, within: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    Later steps start from the files, so they survive lost executors without
    repeating what came before. ``within`` is a work folder to put the step in, for
    :func:`discard` to remove when nothing reads it any more.
    """
    folder = f"{within}/{step}" if within else new_work_folder(df.sparkSession, step)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def discard(spark: SparkSession, work_folder: str) -> None:
    """Remove a folder that the running operator has made with :func:`new_work_folder`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work_folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
