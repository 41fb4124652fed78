"""Keyed tables on Parquet: one row per key, the first load of a key kept.

Parquet tables take no primary key and no in-place update, so the key is kept
by the writer: a batch is first reduced to one row per key, then rows whose key
is already stored are left out with an anti-join, and the rest is appended.
Applying the same batch twice therefore changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``, then by its other columns.

    Written as a grouped minimum of a struct led by the order columns, so the
    reduction combines map-side like any aggregate: a key holding a third of all
    rows is folded within each task before it is shuffled, where a window would
    sort all of its rows in one task.
    """
    keys, order = list(keys), list(order)
    payload = [c for c in df.columns if c not in keys]
    packed = order + [c for c in payload if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in packed])).alias("_first")
    reduced = df.groupBy(*keys).agg(first)
    return reduced.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c)
                            for c in df.columns])


def create_table_if_absent(spark: SparkSession, table: str, schema: StructType,
                           location: str, partition_by: Sequence[str] = (),
                           bucket_by: Sequence[str] = (), buckets: int = 0) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table with ``schema`` at ``location``.

    ``partition_by`` names columns to partition the stored files by (for a
    keyed quote table, the date), so appends can prune what they compare with.
    Partitions already stored at ``location`` become part of the table. With
    ``bucket_by`` (the table's key) the files are stored in ``buckets`` buckets of
    the key, and an append compares its keys with the stored ones without moving
    those. A folder keeps the buckets that it was first written with.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioning = (" PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
                    if partition_by else "")
    if buckets:
        partitioning += " CLUSTERED BY (" + ", ".join(f"`{c}`" for c in bucket_by) + f") INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet{partitioning} "
              f"LOCATION '{location}'")
    if partition_by:
        try:
            spark.read.schema(schema).parquet(location)
        except AnalysisException:  # nothing stored there yet
            return
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def bucket_count(spark: SparkSession, table: str) -> int:
    """In how many buckets ``table`` is stored; 0 if in none."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    return int(found.data_type) if found else 0


def rows_with_new_keys(spark: SparkSession, rows: DataFrame, table: str,
                       keys: Sequence[str], order: Sequence[str], prune_by: str | None = None) -> DataFrame:
    """The first row of each key that ``table`` does not hold yet, with all columns of ``rows``.

    Rows with a NULL key part are left out, as a primary key admits none. The
    stored side contributes only its key columns to the anti-join. With
    ``prune_by`` (a column that the table is partitioned by and that follows
    from the key), stored keys are first cut to the batch's values of that column by a semi-join, which Spark
    can turn into partition pruning.
    """
    stored = spark.table(table)
    if prune_by:
        stored = stored.join(rows.select(prune_by).distinct(), prune_by, "left_semi")
    complete = rows
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    first = keep_first(complete, keys, order)
    if buckets := bucket_count(spark, table):
        # the batch moves to the stored buckets; Spark would push an anti-join below that step and move the table
        held = stored.select(*keys, F.lit(True).alias("_held"))
        return first.repartition(buckets, *keys).join(held, list(keys), "left").where("_held IS NULL").drop("_held")
    return first.join(stored.select(*keys), list(keys), "left_anti")


def append_new_keys(spark: SparkSession, rows: DataFrame, table: str,
                    keys: Sequence[str], order: Sequence[str], prune_by: str | None = None) -> None:
    """Append to ``table`` the first row of each key that the table does not hold yet.

    ``rows`` must have the table's columns; they are matched by name and
    inserted in the table's column order (see :func:`rows_with_new_keys`).
    """
    fresh = rows_with_new_keys(spark, rows, table, keys, order, prune_by)
    if prune_by:  # else every task writes a file into every partition
        fresh = fresh.hint("rebalance", prune_by)
    fresh.select(*spark.table(table).columns).write.insertInto(table)


def unique_table_name(prefix: str, folder: str) -> str:
    """A catalog name for the table stored in ``folder``; other folders give other names."""
    return f"{prefix}_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def load_delimited(spark: SparkSession, path: str, table: str, skip_first_line: bool = True,
                   keys: Sequence[str] = (), order: Sequence[str] = ()) -> None:
    """Append a delimited file to ``table`` field by field, in the table's column order.

    The file is read with the table's own schema, so fields land by position
    and a record with fewer fields than the table leaves the trailing columns
    NULL. ``skip_first_line`` drops each file's first line. With ``keys`` the
    append keeps the table's key: only the first row of each key the table does
    not hold is added, by ``order``, then by file name and place in the file.
    """
    schema = spark.table(table).schema
    rows = (spark.read.schema(schema).option("header", str(skip_first_line).lower())
            .option("mode", "PERMISSIVE").csv(path))
    if keys:
        placed = rows.select("*", F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.file_block_start").alias("_block"),
                             F.monotonically_increasing_id().alias("_line"))
        append_new_keys(spark, placed, table, keys, [*order, "_file", "_block", "_line"])
    else:
        rows.write.insertInto(table)
