"""The quote jobs as Structured Streaming queries.

Sources are folders of Parquet files read with a declared schema, so new files
are picked up as they land. Results go to Parquet folders whose progress is
kept in a checkpoint: restarting a query from its checkpoint resumes after the
last committed micro-batch, and the file sink's commit log keeps a replayed
batch from being written twice. Queries run with an ``availableNow`` trigger
(drain what has landed, then stop) unless another trigger is passed.

Drained results equal the batch jobs over the same rows:

* large moves: a stateless filter appended as rows arrive;
* aligned closes: stream-stream inner joins on the date, with a watermark on
  the date bounding the join state;
* yearly means and maxima: streaming aggregations whose full current table is
  rewritten after each micro-batch (one state row per year or symbol);
* keyed merge: each micro-batch is reduced to the first load per key and only
  keys the table lacks are appended, so replaying a batch changes nothing;
* monthly bars: the same keyed table, from which each micro-batch works out anew
  only the bars that its rows touch, however late they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tabquant.operators import quotes as ops
from tabquant.sources import quote_files as qf
from tabquant.sources.keyed import append_new_keys, create_table_if_absent

#: What Spark sets where nobody chose a number.
DEFAULT_SHUFFLE_PARTITIONS = "200"

# Daily bars as landed.
QUOTE_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("dt", DateType()),
    StructField("open", DoubleType()), StructField("high", DoubleType()),
    StructField("low", DoubleType()), StructField("close", DoubleType()),
    StructField("volume", LongType()), StructField("open_int", LongType()),
    StructField("file_name", StringType()), StructField("loaded_at", TimestampType()),
])

# Aligned closes of three tickers.
ALIGNED_SCHEMA = StructType([StructField("dt", DateType())] + [
    StructField(f"close_{i}", DoubleType()) for i in (1, 2, 3)])

# Monthly bars and the micro-batch that wrote them.
BAR_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("month", DateType()), StructField("n_days", LongType()),
    StructField("open", DoubleType()), StructField("high", DoubleType()), StructField("low", DoubleType()),
    StructField("close", DoubleType()), StructField("volume", LongType()), StructField("batch", LongType()),
])


def read_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_quote_file_stream(spark: SparkSession, folder: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Quote text files landing in ``folder`` as a stream of numbered lines, one file at a time whole."""
    reader = spark.readStream.option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return qf.lines_of_files(qf.whole_files(reader.format("text").load(folder)))


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start stateful queries with ``partitions`` state partitions.

    A query keeps the count that it first started with, as its checkpoint holds it.
    Without ``partitions``, the session's number of shuffle partitions holds if it was
    chosen for the cluster. Spark's default says nothing about the cluster, and as every
    micro-batch visits every state partition, two per core take its place.
    """
    key = "spark.sql.shuffle.partitions"
    current = spark.conf.get(key)
    chosen = int(current) if current != DEFAULT_SHUFFLE_PARTITIONS else 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(partitions or chosen))
    try:
        yield partitions or chosen
    finally:
        spark.conf.set(key, current)


def append_to_folder(stream: DataFrame, output: str, checkpoint: str, wait: bool = True,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder, exactly once per micro-batch."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    with state_partitions(stream.sparkSession):
        query = writer.start()
    return _finish(query, wait)


def rewrite_each_batch(stream: DataFrame, output: str, checkpoint: str,
                       finish: Callable[[DataFrame], DataFrame] = lambda df: df,
                       wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``output`` equal to the aggregation's full current table after every micro-batch.

    ``finish`` turns the aggregated table into the stored rows (for example the
    best ticker of each year). Rewriting the whole table is idempotent, so a
    batch replayed after a restart leaves the same result. An output that does
    not exist yet starts as an empty table of the right columns, so a stream
    with no rows still leaves a readable (empty) result.
    """
    spark = stream.sparkSession
    try:
        spark.read.parquet(output)
    except AnalysisException:
        finish(spark.createDataFrame([], stream.schema)).write.mode("overwrite").parquet(output)

    def store(batch: DataFrame, _batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(output)

    writer = (stream.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    with state_partitions(spark):
        query = writer.start()
    return _finish(query, wait)


def merge_into_keyed_table(stream: DataFrame, table: str, location: str, keys: Sequence[str],
                           order: Sequence[str], checkpoint: str, wait: bool = True,
                           trigger: dict | None = None,
                           partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Upsert each micro-batch into a keyed table, keeping the first load of every key.

    Within a batch the row that sorts first by ``order`` wins; a key the table
    already holds is never replaced, which also makes a replayed batch a no-op.
    With ``partition_by`` (a key column such as the date) the table is stored
    by it and each batch compares only with the partitions it touches, so the
    cost of a batch does not grow with the whole table.
    """
    spark = stream.sparkSession
    create_table_if_absent(spark, table, stream.schema, location, partition_by)
    prune_by = partition_by[0] if partition_by else None

    def merge(batch: DataFrame, _batch_id: int) -> None:
        append_new_keys(batch.sparkSession, batch, table, keys, order, prune_by=prune_by)

    writer = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return _finish(writer.start(), wait)


def keep_monthly_bars(stream: DataFrame, table: str, output: str, checkpoint: str, wait: bool = True,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep each symbol's monthly bars current under ``<output>/bars`` as quotes arrive.

    The first load of every (symbol, dt) goes into ``table``, stored by month under
    ``<output>/quotes``. A micro-batch then reads the months that it touches and writes
    new bars for its symbols in them, as the version named after the batch; earlier
    versions stay until :func:`current_bars` passes them over, so readers always find a
    whole table. A batch replayed after a stop finds its quotes stored and writes the
    same version again. No watermark is needed and no row comes too late.
    """
    spark = stream.sparkSession
    dated = stream.withColumn("month", F.trunc("dt", "month"))
    create_table_if_absent(spark, table, dated.schema, f"{output}/quotes", ["month"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        append_new_keys(session, batch, table, ["symbol", "dt"], ["loaded_at"], prune_by="month")
        touched = batch.select("symbol", "month").distinct()
        quotes = session.table(table).join(touched, ["symbol", "month"], "left_semi")
        ops.monthly_bars(quotes).write.mode("overwrite").parquet(f"{output}/bars/batch={batch_id}")
        batch.unpersist()

    writer = (dated.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return _finish(writer.start(), wait)


def current_bars(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of every bar that :func:`keep_monthly_bars` has written under ``output``."""
    bars = spark.read.schema(BAR_SCHEMA).parquet(f"{output}/bars")
    names = BAR_SCHEMA.fieldNames()[2:-1]
    latest = bars.groupBy("symbol", "month").agg(F.max_by(F.struct(*names), "batch").alias("bar"))
    return latest.select("symbol", "month", "bar.*")


def large_moves(quotes: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Quotes moving more than ``threshold`` from open to close, as they arrive."""
    return ops.large_moves(quotes, threshold)


def aligned_closes(quotes: DataFrame, symbols: Sequence[str], lateness_days: int = 500) -> DataFrame:
    """Stream-stream inner joins of three tickers on the date.

    Each side carries a watermark of ``lateness_days`` on its date, and the
    join keys are those watermarked dates, so a date's buffered rows are
    dropped once every side's watermark has passed it: join state stays bounded
    by the allowed lateness instead of growing with the history.
    """
    sides = []
    for i, s in enumerate(symbols, start=1):
        side = (quotes.where(F.col("symbol") == F.lit(s))
                .select(F.col("dt").cast("timestamp").alias(f"_t{i}"), F.col("close").alias(f"close_{i}"))
                .withWatermark(f"_t{i}", f"{int(lateness_days)} days"))
        sides.append(side)
    joined = sides[0]
    for i, side in enumerate(sides[1:], start=2):
        joined = joined.join(side, F.col("_t1") == F.col(f"_t{i}"), "inner")
    return joined.select(F.col("_t1").cast("date").alias("dt"),
                         *[f"close_{i}" for i in range(1, len(symbols) + 1)])


def yearly_average(aligned: DataFrame, n: int = 3) -> DataFrame:
    """Running yearly means of the aligned closes: one state row per year."""
    return ops.yearly_average(aligned, n)


def max_change(quotes: DataFrame) -> DataFrame:
    """Running largest percentage change per symbol."""
    return ops.max_change_per_symbol(ops.with_percent_change(quotes))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Raw quote lines classified as they land (see :func:`tabquant.sources.quote_files.classify_lines`)."""
    return qf.classify_lines(lines)
