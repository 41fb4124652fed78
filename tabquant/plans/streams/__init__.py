"""Streaming jobs over the quote tables of a folder.

The tables in ``tables_dir`` are the stream source, each one file or a folder of
part files: a job reads them with a declared schema through a file stream, drains what has landed
(``availableNow``), stores its output with a checkpoint under ``output`` and
returns the stored rows. Rerunning a job with the same ``output`` resumes from
its checkpoint; with nothing new landed it changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabquant.operators import quotes as ops
from tabquant.session import new_work_folder
from tabquant.sources import quote_files as qf
from tabquant.sources.keyed import unique_table_name
from tabquant.sources.tables import read_table, table_path
from tabquant.streaming import quotes as sq


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """A stream of one table; the path is a pattern, as a file stream takes a single file only by pattern."""
    return sq.read_stream(spark, f"{table_path(tables_dir, name)[:-1]}[t]", schema)


def _quote_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table_stream(spark, tables_dir, "daily_quotes", sq.QUOTE_SCHEMA)


def _symbols(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None, output: str) -> list[str]:
    """The given tickers, or those picked when ``output`` was first written, which its checkpoint holds."""
    if symbols:
        return list(symbols)
    folder, schema = f"{output}/symbols", "place int, symbol string"
    try:
        return [r.symbol for r in spark.read.schema(schema).parquet(folder).orderBy("place").collect()]
    except AnalysisException:
        picked = ops.pick_symbols(read_table(spark, tables_dir, "daily_quotes"), 3)
        spark.createDataFrame(list(enumerate(picked)), schema).coalesce(1).write.parquet(folder)
        return picked


def stream_large_moves(spark: SparkSession, tables_dir: str, threshold: float = 2.0,
                       output: str | None = None) -> DataFrame:
    """Append large moves to a Parquet folder as quotes arrive; returns the stored rows."""
    output = output or new_work_folder(spark, "stream_large_moves")
    sq.append_to_folder(sq.large_moves(_quote_stream(spark, tables_dir), threshold),
                        f"{output}/rows", f"{output}/checkpoint")
    return spark.read.parquet(f"{output}/rows")


def stream_align_closes(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None,
                        lateness_days: int = 500, output: str | None = None) -> DataFrame:
    """Join three tickers' quote streams on date into a Parquet folder of aligned closes."""
    output = output or new_work_folder(spark, "stream_align_closes")
    chosen = _symbols(spark, tables_dir, symbols, output)
    aligned = sq.aligned_closes(_quote_stream(spark, tables_dir), chosen, lateness_days)
    sq.append_to_folder(aligned, f"{output}/aligned", f"{output}/checkpoint")
    return spark.read.parquet(f"{output}/aligned")


def _yearly(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None, output: str,
            best: bool) -> DataFrame:
    chosen = _symbols(spark, tables_dir, symbols, output)
    stream_align_closes(spark, tables_dir, chosen, output=f"{output}/align")
    aligned = sq.read_stream(spark, f"{output}/align/aligned", sq.ALIGNED_SCHEMA)
    finish = (lambda df: ops.yearly_best_symbol(df, chosen)) if best else (lambda df: df)
    sq.rewrite_each_batch(sq.yearly_average(aligned), f"{output}/yearly", f"{output}/checkpoint",
                          finish)
    return spark.read.parquet(f"{output}/yearly")


def stream_yearly_average(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None,
                          output: str | None = None) -> DataFrame:
    """Yearly mean closes kept current from the stream of aligned closes."""
    return _yearly(spark, tables_dir, symbols, output or new_work_folder(spark, "stream_yearly"), False)


def stream_yearly_best_symbol(spark: SparkSession, tables_dir: str,
                              symbols: Sequence[str] | None = None,
                              output: str | None = None) -> DataFrame:
    """The ticker(s) with the highest yearly mean close, kept current as aligned closes arrive."""
    return _yearly(spark, tables_dir, symbols, output or new_work_folder(spark, "stream_best"), True)


def stream_max_change(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each ticker's largest percentage change, kept current as quotes arrive."""
    output = output or new_work_folder(spark, "stream_max_change")
    sq.rewrite_each_batch(sq.max_change(_quote_stream(spark, tables_dir)), f"{output}/maxima",
                          f"{output}/checkpoint")
    return spark.read.parquet(f"{output}/maxima")


def stream_parse_quote_files(spark: SparkSession, tables_dir: str,
                             output: str | None = None) -> DataFrame:
    """Parse quote lines as they land into typed quotes and a quarantine of bad lines.

    Two queries share the classification: valid lines append to ``typed``,
    invalid ones with their reason to ``quarantine``; each has its own
    checkpoint. Returns the typed quotes.
    """
    output = output or new_work_folder(spark, "stream_parse_quotes")
    lines = _table_stream(spark, tables_dir, "quote_lines", qf.LINE_SCHEMA)
    classified = sq.classified_lines(lines)
    sq.append_to_folder(qf.parsed_quotes(classified), f"{output}/typed", f"{output}/checkpoint_typed")
    sq.append_to_folder(qf.rejected_lines(classified), f"{output}/quarantine",
                        f"{output}/checkpoint_quarantine")
    return spark.read.parquet(f"{output}/typed")


def stream_parse_quote_text_files(spark: SparkSession, path: str,
                                  output: str | None = None) -> DataFrame:
    """Parse quote text files as they land in ``path`` into typed quotes and a quarantine.

    Each file is read whole as it arrives, so its lines arrive together and are
    numbered per file; valid lines append to ``typed``, invalid ones with their
    reason to ``quarantine``, each with its own checkpoint.
    """
    output = output or new_work_folder(spark, "stream_parse_text")
    classified = sq.classified_lines(sq.read_quote_file_stream(spark, path))
    sq.append_to_folder(qf.parsed_quotes(classified), f"{output}/typed", f"{output}/checkpoint_typed")
    sq.append_to_folder(qf.rejected_lines(classified), f"{output}/quarantine",
                        f"{output}/checkpoint_quarantine")
    return spark.read.parquet(f"{output}/typed")


def stream_quote_key_merge(spark: SparkSession, tables_dir: str, output: str | None = None,
                           table: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Upsert streamed quote loads into a table keyed by (symbol, dt), first load kept.

    ``partition_by=["dt"]`` stores the table by date so each micro-batch only
    compares with the dates it brings.
    """
    output = output or new_work_folder(spark, "stream_key_merge")
    table = table or unique_table_name("stream_quote_keyed", output)
    sq.merge_into_keyed_table(_quote_stream(spark, tables_dir), table, f"{output}/table",
                              ["symbol", "dt"], ["loaded_at"], f"{output}/checkpoint",
                              partition_by=partition_by)
    return spark.table(table).select(*sq.QUOTE_SCHEMA.fieldNames())


def stream_monthly_bars(spark: SparkSession, tables_dir: str, output: str | None = None,
                        table: str | None = None) -> DataFrame:
    """Monthly price bars of every ticker, kept current as quotes arrive.

    Only the first load of a (symbol, dt) counts, and late quotes change the bars of
    their month. While the stream runs, :func:`tabquant.streaming.quotes.current_bars`
    reads the bars so far.
    """
    output = output or new_work_folder(spark, "stream_monthly_bars")
    table = table or unique_table_name("stream_monthly_quotes", output)
    sq.keep_monthly_bars(_quote_stream(spark, tables_dir), table, output, f"{output}/checkpoint")
    return sq.current_bars(spark, output)
