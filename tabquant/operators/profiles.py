"""What the columns of text tables hold: types judged on every field, missing and distinct values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabquant.sources.sinks import store_step

#: Types from narrow to wide; a column has the widest type among its fields.
TYPES = ["whole", "number", "text"]
_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _same_number(whole: Column, double: Column) -> Column:
    """One text per value, so that 1, 01 and 1.0 are the same number and large whole numbers stay exact."""
    near = F.when(F.abs(double) < 2**53, double.try_cast("bigint"))
    return F.coalesce(whole, F.when(near.cast("double") == double, near)).cast("string")


def profile_columns(tables: Mapping[str, DataFrame], missing: str = "NA") -> DataFrame:
    """One row per table and column: its type, rows, missing and distinct values, and mean.

    A field is missing if, trimmed, it is empty or equals ``missing``. ``type`` is
    'whole' if all other fields are whole numbers of 64 bits, else 'number' if all are
    decimal numbers, else 'text'; 'empty' if there are none. Numbers are distinct by
    value, texts as stored. ``mean`` counts repeats and is NULL for other than numbers.

    Equal fields are counted together within each task first, so types are told once
    for each different field, and a value that fills a column costs no more than others.
    The different fields are stored before they are judged, so a task never holds them
    in more than one form.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, i, c) for t, df in tables.items() for i, c in enumerate(df.columns, 1)]
    names = spark.createDataFrame([(k, *c) for k, c in enumerate(columns)],
                                  "place int, table_name string, position int, column_name string")
    places = {(t, i): k for k, (t, i, _) in enumerate(columns)}
    cells = reduce(DataFrame.unionByName, [df.select(F.inline(F.array(*[
        F.struct(F.lit(places[t, i]).alias("place"), F.col(f"`{c}`").cast("string").alias("field"))
        for i, c in enumerate(df.columns, 1)]))) for t, df in tables.items()])
    fields = store_step(cells.groupBy("place", "field").agg(F.count("*").alias("n")), "different-fields")

    bare = F.trim("field")
    present = fields.withColumn("bare", F.when((bare != "") & (bare != missing), bare))
    whole = F.when(F.col("bare").rlike(_WHOLE), F.col("bare").try_cast("bigint"))
    double = F.when(F.col("bare").rlike(_NUMBER), F.col("bare").try_cast("double"))
    typed = present.withColumns({"whole": whole, "double": double})
    kind = F.when(F.col("whole").isNotNull(), 0).when(F.col("double").isNotNull(), 1).when(F.col("bare").isNotNull(), 2)
    judged = typed.groupBy("place").agg(
        F.max(kind).alias("type"), F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("bare").isNotNull(), F.col("n"))), F.lit(0)).alias("n_found"),
        F.count("bare").alias("texts"), F.sum(F.col("double") * F.col("n")).alias("total"))
    number = F.coalesce(_same_number(F.col("whole"), F.col("double")), F.col("double").cast("string"))
    numbers = (typed.select("place", number.alias("number")).where("number IS NOT NULL").distinct()
               .groupBy("place").agg(F.count("*").alias("numbers")))
    numeric = F.col("type") < 2
    return names.join(judged, "place", "left").join(numbers, "place", "left").select(
        "table_name", "position", "column_name", F.coalesce(F.get(F.array(*map(F.lit, TYPES)), "type"), F.lit("empty")).alias("type"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce(F.col("n_rows") - F.col("n_found"), F.lit(0)).alias("n_missing"),
        F.coalesce(F.when(numeric, F.col("numbers")).otherwise(F.col("texts")), F.lit(0)).alias("n_distinct"),
        F.when(numeric, F.col("total") / F.col("n_found")).alias("mean"))
