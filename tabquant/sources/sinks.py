"""Writing results and reading them back."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabquant.session import new_work_folder

#: Options for large text files: compressed, as text with names or codes in every row takes far more
#: room than its table. One task reads a compressed file, so files are kept short.
COMPRESSED_TEXT = {"compression": "gzip", "maxRecordsPerFile": 100_000}


def _check_replaceable(df: DataFrame, path: str) -> None:
    """Refuse to replace a folder unless it is absent, empty, or holds the same columns.

    Replacing is meant for a job's own earlier output; a folder of Parquet with
    other columns is someone else's data and is left alone.
    """
    try:
        existing = df.sparkSession.read.parquet(path).columns
    except AnalysisException:
        return
    if sorted(existing) != sorted(df.columns):
        raise ValueError(f"{path} holds other data ({existing}); not replacing it")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as a Parquet folder, replacing an earlier output of the same columns."""
    _check_replaceable(df, path)
    if partition_by:  # rebalanced, else every task writes a file into every partition
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder with its stored schema."""
    return spark.read.parquet(path)


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored rows.

    The returned DataFrame reads the files, so its lineage stops at the write:
    later steps do not rerun the plan that produced ``df``.
    """
    write_parquet(df, path)
    return scan_parquet(df.sparkSession, path)


def store_step(df: DataFrame, step: str) -> DataFrame:
    """Write an intermediate table to a fresh folder of the shared checkpoint folder and read it back.

    What follows starts from the files, so it survives lost executors and sees the
    same rows however often it is planned.
    """
    folder = new_work_folder(df.sparkSession, step)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword frame visible under its keyword as a view name.

    Views get run-unique names behind the scenes, so concurrent jobs in one
    session cannot see each other's frames; ``{name}`` placeholders in ``sql``
    are replaced by those names.
    """
    tag = uuid.uuid4().hex[:8]
    names = {}
    for name, frame in frames.items():
        view = f"{name}_{tag}"
        frame.createOrReplaceTempView(view)
        names[name] = view
    return spark.sql(sql.format(**names))


def _check_documents(spark: SparkSession, path: str, id_column: str) -> None:
    """Refuse to replace a folder with files of another kind, or whose first line is no document with ``id_column``."""
    try:
        held = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException:
        return
    names = held.select(F.substring_index("path", "/", -1).alias("name"), "length")
    if names.where(~F.col("name").startswith("part-") | ~F.col("name").contains(".txt")).limit(1).count():
        raise ValueError(f"{path} holds other files; not replacing it")
    first = spark.read.text(path).select(F.get_json_object("value", f"$.{id_column}")).first()
    if first is not None and first[0] is None:
        raise ValueError(f"{path} holds other text; not replacing it")


def write_documents(rows: DataFrame, path: str, id_column: str) -> DataFrame:
    """Store each row as one flat JSON document per line and read the documents back.

    NULL columns are left out of a document, empty strings are kept, and numbers
    stay JSON numbers. Returns ``(id_column, document)`` read from the stored
    JSON Lines folder, whose files are compressed by gzip. A folder is replaced only if it is absent, empty or holds
    documents with this id.
    """
    _check_documents(rows.sparkSession, path, id_column)
    documents = rows.select(F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
                            .alias("value"))
    documents.write.mode("overwrite").options(**COMPRESSED_TEXT).text(path)
    stored = rows.sparkSession.read.text(path)
    id_type = rows.schema[id_column].dataType.simpleString()
    return stored.select(
        F.get_json_object("value", f"$.{id_column}").cast(id_type).alias(id_column),
        F.col("value").alias("document"))
