"""Jobs over raw quote file lines (the ``quote_lines`` table).

``quote_lines`` is what :func:`tabquant.sources.quote_files.scan_quote_files`
yields for a folder of quote files: one row per physical line, numbered per
file. The same jobs therefore run on files in storage or on landed lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tabquant.functions.columns import PCT_TYPE, percent_change
from tabquant.operators import quotes as ops
from tabquant.session import new_work_folder, run_concurrently
from tabquant.sources import quote_files as qf
from tabquant.sources.keyed import (append_new_keys, create_table_if_absent, rows_with_new_keys,
                                    unique_table_name)
from tabquant.sources.sinks import query_views, replace_parquet, store_step, write_parquet
from tabquant.sources.tables import read_table

# A quote table keyed by ticker and date; pct_change is filled by a later step.
QUOTE_TABLE_SCHEMA = StructType(
    [f for f in qf.PARSED_SCHEMA.fields if f.name not in ("file_name", "line_no")]
    + [StructField("pct_change", DecimalType(18, 5))])
QUOTE_TABLE_COLUMNS = [f.name for f in QUOTE_TABLE_SCHEMA.fields]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_lines")


def parse_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily quotes of every valid line, against the fixed seven-field layout."""
    return qf.parsed_quotes(qf.classify_lines(_lines(spark, tables_dir)))


def parse_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed daily quotes of every valid line of the quote text files under ``path``."""
    return qf.parsed_quotes(qf.classify_lines(qf.scan_quote_files(spark, path)))


def quote_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail parsing, with the first check each fails."""
    return qf.rejected_lines(qf.classify_lines(_lines(spark, tables_dir)))


def drop_header_lines(spark: SparkSession, tables_dir: str, ignore_case: bool = False) -> DataFrame:
    """Every line that differs from its file's first line."""
    return qf.drop_header_lines(_lines(spark, tables_dir), ignore_case)


def drop_header_by_first_field(spark: SparkSession, tables_dir: str,
                               token: str = "Date") -> DataFrame:
    """Every line whose first comma-separated field is not exactly ``token``."""
    return qf.drop_header_by_first_field(_lines(spark, tables_dir), token)


def split_quote_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split on plain commas into its text fields."""
    return qf.split_plain_fields(_lines(spark, tables_dir))


def _table_rows(parsed: DataFrame) -> DataFrame:
    """Parsed quotes with the quote table's columns, beside the line that each came from."""
    return parsed.select(*QUOTE_TABLE_COLUMNS[:-1], F.lit(None).cast(PCT_TYPE).alias("pct_change"),
                         "line_no", "file_name")


def _load_quote_table(spark: SparkSession, lines: DataFrame, table: str, location: str) -> None:
    """Create the keyed quote table if absent and append each file without its first line.

    Within a ticker, a date already stored is not appended again; among new
    rows the smaller line number wins.
    """
    create_table_if_absent(spark, table, QUOTE_TABLE_SCHEMA, location)
    rows = _table_rows(qf.parsed_quotes(qf.classify_lines(qf.skip_first_lines(lines))))
    append_new_keys(spark, rows, table, ["symbol", "dt"], ["line_no", "file_name"])


def quote_load_report(spark: SparkSession, tables_dir: str, table: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Load quote files into the keyed quote table and account for every line of every file.

    Each file's first line is skipped, whatever it holds. Per (symbol, dt) the smallest
    line number is stored (at a tie the smaller file name), unless the table under
    ``<output>/table`` holds the key already. One row per file, also stored under
    ``<output>/report``: its lines are ignored (first, blank and header lines), rejected
    (kept with their reason under ``<output>/quarantine``), duplicates or loaded, and the
    four counts add up to ``n_lines``. The rows to load are written down with their files
    before they are appended, so the report tells what was stored and not what was meant
    to be. Running it again with the same ``output`` loads nothing.
    """
    output = output or new_work_folder(spark, "quote_load")
    table = table or unique_table_name("quote_load", output)
    create_table_if_absent(spark, table, QUOTE_TABLE_SCHEMA, f"{output}/table")
    lines = store_step(qf.classify_lines(_lines(spark, tables_dir)), "quote-load-lines")
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("first_line"))
    placed = lines.join(first, "file_name").withColumn(
        "kind", F.when(F.col("line_no") == F.col("first_line"), "first").otherwise(F.col("kind")))
    fresh = store_step(rows_with_new_keys(spark, _table_rows(placed.where("kind = 'parsed'")), table,
                                          ["symbol", "dt"], ["line_no", "file_name"]), "quote-load-rows")
    fresh.select(*QUOTE_TABLE_COLUMNS).write.insertInto(table)
    write_parquet(qf.rejected_lines(placed), f"{output}/quarantine")

    loaded = fresh.groupBy("file_name").agg(F.count("*").alias("n_loaded"))
    of_kind = lambda *kinds: F.count_if(F.col("kind").isin(*kinds))
    counts = placed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), of_kind("first", "blank", "header").alias("n_ignored"),
        of_kind("rejected").alias("n_rejected"), of_kind("parsed").alias("n_parsed"))
    n_loaded = F.coalesce("n_loaded", F.lit(0))
    return replace_parquet(counts.join(loaded, "file_name", "left").select(
        "file_name", qf.symbol_of("file_name").alias("symbol"), "n_lines", "n_ignored", "n_rejected",
        (F.col("n_parsed") - n_loaded).alias("n_duplicates"), n_loaded.alias("n_loaded")), f"{output}/report")


def quote_table_append(spark: SparkSession, tables_dir: str, table: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Append parsed quote files by position into a table keyed by (symbol, dt).

    The last column, ``pct_change``, stays NULL. Appending the same files again
    adds nothing.
    """
    location = location or new_work_folder(spark, "quote_table")
    table = table or unique_table_name("quote_table", location)
    _load_quote_table(spark, _lines(spark, tables_dir), table, location)
    return spark.table(table)


def largest_move_by_symbol(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Load each ticker's file into a date-keyed table, store pct_change, return the largest moves.

    Steps: create the keyed quote table and load every file without its first
    line, keeping the first row of each (symbol, dt); store the table again with
    ``pct_change`` filled; return, per ticker, every date at its largest change.
    """
    output = output or new_work_folder(spark, "largest_move")
    table = unique_table_name("quote_table", output)
    _load_quote_table(spark, _lines(spark, tables_dir), table, f"{output}/loaded")
    loaded = spark.table(table)
    with_change = loaded.withColumn("pct_change", percent_change("open", "close"))
    stored = replace_parquet(with_change, f"{output}/with_change")
    return ops.rows_at_max_change(stored)


_YEARLY_SQL = """
SELECT CAST(year(dt) AS INT) AS year,
       CAST(sum(close_1) / count(close_1) AS DOUBLE) AS avg_1,
       CAST(sum(close_2) / count(close_2) AS DOUBLE) AS avg_2,
       CAST(sum(close_3) / count(close_3) AS DOUBLE) AS avg_3
FROM {aligned}
GROUP BY CAST(year(dt) AS INT)
"""

_LARGE_MOVES_SQL = """
SELECT symbol, dt, open, high, low, close, volume
FROM {quotes}
WHERE abs(close - open) > {threshold}
"""


def stock_comparison(spark: SparkSession, tables_dir: str,
                     symbols: Sequence[str] | None = None, threshold: float = 2.0,
                     output: str | None = None) -> DataFrame:
    """From raw quote files: large moves, aligned closes, and the best ticker of each year.

    1. Parse every line once and store it with its kind, partitioned by kind,
       so later steps read the typed quotes by partition pruning; store the
       invalid lines with their reasons as a quarantine.
    2. Store each ticker's large moves (``|close - open| > threshold``).
    3. Store the closes of three tickers aligned on shared dates, replacing
       earlier output, and read them back.
    4. Store the yearly means of the stored aligned closes and return, per
       year, the ticker(s) whose mean is the greatest.

    The quarantine, the large moves and steps 3-4 are independent and run as
    concurrent jobs.
    """
    output = output or new_work_folder(spark, "stock_comparison")
    classified = qf.classify_lines(_lines(spark, tables_dir))
    write_parquet(classified, f"{output}/lines", partition_by=["kind"])
    lines = spark.read.parquet(f"{output}/lines")
    quotes = qf.parsed_quotes(lines.where(F.col("kind") == "parsed"))
    rejects = qf.rejected_lines(lines.where(F.col("kind") == "rejected"))
    exact_threshold = format(Decimal(str(threshold)), "f")
    moves = query_views(spark, _LARGE_MOVES_SQL.replace("{threshold}", exact_threshold),
                        quotes=quotes)

    def compare() -> DataFrame:
        chosen = list(symbols) if symbols else ops.pick_symbols(quotes, 3)
        aligned = replace_parquet(ops.align_closes(quotes, chosen), f"{output}/aligned_closes")
        yearly = replace_parquet(query_views(spark, _YEARLY_SQL, aligned=aligned),
                                 f"{output}/yearly_means")
        return ops.yearly_best_symbol(yearly, chosen)

    _, _, best = run_concurrently([
        lambda: write_parquet(rejects, f"{output}/quarantine"),
        lambda: write_parquet(moves, f"{output}/large_moves", partition_by=["symbol"]),
        compare])
    return best
