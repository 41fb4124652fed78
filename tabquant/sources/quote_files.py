"""Raw quote files: scanning them as numbered lines and parsing the seven-field layout.

A quote file holds ``Date,Open,High,Low,Close,Volume,OpenInt`` lines; the ticker
is only in the file name. Files arrive dirty: CRLF ends, headers that recur or
are missing, padded numbers, ``n/a`` prices, six-field rows, slashed dates and
quoted volumes with a thousands comma. Every line is classified as exactly one
of ``blank``, ``header``, ``parsed`` or ``rejected`` by column expressions, so
parsing is a single map-only projection that code generation compiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tabquant.functions.columns import PRICE_TYPE

# The physical layout of a quote file, as its header names it.
QUOTE_FIELDS = ["Date", "Open", "High", "Low", "Close", "Volume", "OpenInt"]

# Raw lines of quote files: one row per physical line, numbered from 1 in each file.
LINE_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("value", StringType(), False),
])

# Typed quotes parsed from the lines.
PARSED_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("symbol", StringType()),
    StructField("dt", DateType()),
    StructField("open", DecimalType(10, 5)),
    StructField("high", DecimalType(10, 5)),
    StructField("low", DecimalType(10, 5)),
    StructField("close", DecimalType(10, 5)),
    StructField("volume", LongType()),
    StructField("open_int", LongType()),
])

PARSED_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]
REJECT_COLUMNS = ["file_name", "line_no", "value", "reason"]

# Stands in for a comma inside double quotes while a line is split.
_SHIELD = "\u0001"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_PLAIN_DECIMAL_5 = r"^-?[0-9]+(\.[0-9]{1,5})?$"
_PLAIN_WHOLE = r"^-?[0-9]+$"


def lines_of_files(files: DataFrame) -> DataFrame:
    """``(file_name, line_no, value)`` rows from ``(file_name, value)`` whole-file texts.

    Texts are split on LF, so line numbers are exact per file and a trailing
    carriage return stays in ``value``; a final LF does not make an extra
    empty line.
    """
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select(
        "file_name",
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def whole_files(raw: DataFrame) -> DataFrame:
    """``(file_name, value)`` of a whole-text read, the name from a ``file_name=`` folder if any."""
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    return raw.select(name.cast("string").alias("file_name"), "value")


def scan_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Read quote text files as ``(file_name, line_no, value)`` rows.

    A large file is read in as many splits as any other: lines are counted per split,
    and a line's number is its place in the split after the lines of the splits before.
    Lines end at LF, so a trailing carriage return stays in ``value``. When the files
    sit in ``file_name=<name>`` folders (as a partitioned write lays them out), that
    folder name is the file's name; each such folder then holds one text file.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    split = ["_file", "_split"]
    # the ids of a split's lines follow each other, as one task reads it from end to end
    lines = raw.select(name.cast("string").alias("file_name"), "value", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_id"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).select(
        *split, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return lines.join(offsets, split).select(
        "file_name", (F.col("_id") + F.col("_offset")).cast("int").alias("line_no"), "value")


def strip_cr(value: str | Column = "value") -> Column:
    """The line without one trailing carriage return."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(v, r"\r\z", "")


def quote_aware_fields(line: Column) -> Column:
    """Split on commas outside double quotes, then drop the quote marks.

    The line is cut at its quote marks; odd pieces lie inside quotes, so their
    commas are shielded before the comma split and restored after it. An
    unmatched quote opens a quoted stretch to the end of the line, as in CSV.
    Lines without a quote mark take the plain split.
    """
    pieces = F.split(line, '"', -1)
    shielded = F.transform(pieces, lambda s, i: F.when(i % 2 == 1, F.replace(s, F.lit(","), F.lit(_SHIELD)))
                           .otherwise(s))
    aware = F.transform(F.split(F.array_join(shielded, ""), ",", -1),
                        lambda f: F.replace(f, F.lit(_SHIELD), F.lit(",")))
    return F.when(line.contains('"'), aware).otherwise(F.split(line, ",", -1))


def symbol_of(file_name: str | Column = "file_name") -> Column:
    """The ticker of a quote file: its name up to the first '.', upper-cased."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.upper(F.substring_index(c, ".", 1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank, header, parsed, rejected), ``reason`` and typed quote columns.

    Checks, in order: exactly seven quote-aware fields (``field_count``); field 1
    a ``yyyy-MM-dd`` calendar date (``bad_date``); fields 2-5 plain decimals with
    at most five decimals that fit ``DECIMAL(10,5)`` and fields 6-7 plain whole
    numbers in 64 bits (``bad_number``). Fields are trimmed before checking.
    """
    line = strip_cr("value")
    fields = quote_aware_fields(line)
    f = [F.trim(F.get(F.col("_fields"), i)) for i in range(7)]
    first = F.trim(F.get(F.col("_fields"), 0))

    date_ok = f[0].rlike(_ISO_DATE) & f[0].try_cast(DateType()).isNotNull()
    prices_ok = [f[i].rlike(_PLAIN_DECIMAL_5) & f[i].try_cast(PRICE_TYPE).isNotNull()
                 for i in range(1, 5)]
    counts_ok = [f[i].rlike(_PLAIN_WHOLE) & f[i].try_cast(LongType()).isNotNull()
                 for i in (5, 6)]
    numbers_ok = prices_ok[0]
    for ok in prices_ok[1:] + counts_ok:
        numbers_ok = numbers_ok & ok

    reason = (F.when(F.size("_fields") != 7, F.lit("field_count"))
              .when(~date_ok, F.lit("bad_date"))
              .when(~numbers_ok, F.lit("bad_number")))
    kind = (F.when(F.trim(F.col("_line")) == "", F.lit("blank"))
            .when(F.lower(first) == "date", F.lit("header"))
            .when(F.col("_reason").isNull(), F.lit("parsed"))
            .otherwise(F.lit("rejected")))
    parsed = F.col("_kind") == "parsed"

    def typed(i: int, t) -> Column:
        return F.when(parsed, f[i].try_cast(t))

    return (lines
            .withColumn("_line", line)
            .withColumn("_fields", fields)
            .withColumn("_reason", reason)
            .withColumn("_kind", kind)
            .select("file_name", "line_no", "value",
                    F.col("_kind").alias("kind"),
                    F.when(F.col("_kind") == "rejected", F.col("_reason")).alias("reason"),
                    symbol_of("file_name").alias("symbol"),
                    typed(0, DateType()).alias("dt"),
                    typed(1, PRICE_TYPE).alias("open"),
                    typed(2, PRICE_TYPE).alias("high"),
                    typed(3, PRICE_TYPE).alias("low"),
                    typed(4, PRICE_TYPE).alias("close"),
                    typed(5, LongType()).alias("volume"),
                    typed(6, LongType()).alias("open_int")))


def parsed_quotes(classified: DataFrame) -> DataFrame:
    """The typed quotes of valid lines, repeated lines kept."""
    return classified.where(F.col("kind") == "parsed").select(*PARSED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines as stored, with the first check each fails."""
    return classified.where(F.col("kind") == "rejected").select(*REJECT_COLUMNS)


def skip_first_lines(lines: DataFrame) -> DataFrame:
    """Drop line 1 of every file, whatever it holds, as a loader told to skip one row does."""
    return lines.where(F.col("line_no") != 1)


def drop_header_lines(lines: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Remove every line equal to its file's first line, as a header filter does.

    The header of each file is its line 1; the per-file header table is one row
    per file and joins back on ``file_name``. Comparison is exact unless
    ``ignore_case``, which lower-cases both sides and nothing else. A file
    without a header loses its first data line and every exact copy of it.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.col("value").alias("_header")))
    joined = lines.join(headers, "file_name", "left")
    value, header = F.col("value"), F.col("_header")
    if ignore_case:
        value, header = F.lower(value), F.lower(header)
    keep = header.isNull() | (value != header)
    return joined.where(keep).select("file_name", "line_no", "value")


def drop_header_by_first_field(lines: DataFrame, token: str = "Date") -> DataFrame:
    """Remove lines whose text before the first comma equals ``token`` exactly."""
    return lines.where(F.substring_index("value", ",", 1) != F.lit(token))


def split_plain_fields(lines: DataFrame) -> DataFrame:
    """Split each line (one trailing CR removed) on plain commas.

    Follows the common string-split rule: quotes get no special treatment,
    nothing is trimmed, trailing empty fields are dropped and an empty line
    gives one empty field.
    """
    line = strip_cr("value")
    fields = (F.when(line == "", F.array(F.lit("")))
              .when(line.rlike(r"^,+\z"), F.array().cast("array<string>"))
              .otherwise(F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)))
    return lines.select("file_name", "line_no", fields.alias("fields")).withColumn(
        "n_fields", F.size("fields").cast("int"))
