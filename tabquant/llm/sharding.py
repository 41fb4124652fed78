"""Shards of near equal bytes by a consistent-hash ring with bounded loads.

Every shard owns many points of a ring. A row's key hashes to a place on the
ring and belongs to the next point clockwise; when that point's shard is full,
the row goes on to the next shard with room. The ring is walked with its cells
(a fixed number of hash ranges), never with single rows, so the walk costs the
same for any number of rows, and a new shard moves few cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabquant.llm.words import stored


def ring_cell(key: str, salt: Column, cells: int) -> Column:
    """The ring cell of a row; rows without a key are spread by ``salt``."""
    return F.pmod(F.xxhash64(key, F.when(F.col(key).isNull(), salt)), F.lit(cells)).cast("int")


def place_cells(spark: SparkSession, loads: DataFrame, shards: int, cells: int,
                points: int = 128, slack: float = 0.0005) -> DataFrame:
    """Walk the ring with every cell: ``cell`` and its ``shard``.

    ``loads`` has ``cell`` and ``bytes``, at most ``cells`` rows. No shard gets
    more than ``1 + slack`` times the mean, unless single cells are too large for
    that; such a cell goes to the emptiest shard. Large cells are placed first.
    """
    n = shards * points
    ring = spark.range(n).select(
        F.floor(F.col("id") / points).cast("int").alias("shard"),  # a shard keeps its points when others join
        F.pmod(F.xxhash64(F.lit("ring"), "id"), F.lit(cells)).cast("int").alias("at"), "id")
    owners = ring.agg(F.array_sort(F.collect_list(F.struct("at", "id", "shard"))).alias("ring")).select(
        F.expr("transform(ring, p -> p.shard)").alias("owners"))
    # points before a cell, counted in one ordered pass over cells and points
    along = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    starts = (loads.select(F.col("cell").alias("at"), "bytes", F.lit(0).alias("point"))
              .unionByName(ring.select("at", F.lit(0).cast("long").alias("bytes"), F.lit(1).alias("point")))
              .select("at", "bytes", "point", F.coalesce(F.sum("point").over(along), F.lit(0)).alias("start"))
              .where("point = 0"))
    todo = starts.agg(
        F.array_sort(F.collect_list(F.struct(
            (-F.col("bytes")).alias("minus"), F.col("at").alias("cell"), "bytes",
            F.col("start").cast("int").alias("start")))).alias("todo"),
        F.ceil(F.coalesce(F.sum("bytes"), F.lit(0)) * (1 + slack) / shards).alias("room"))
    starts = todo.join(owners, how="inner")  # one row beside one row

    def choose(acc: Column, cell: Column) -> Column:
        fits = lambda s: F.get(acc["loads"], s) + cell["bytes"] <= F.col("room")
        home = F.get("owners", cell["start"] % n)
        onward = F.concat(F.slice("owners", cell["start"] % n + 1, F.lit(n)),
                          F.slice("owners", F.lit(1), cell["start"] % n))
        emptiest = (F.array_position(acc["loads"], F.array_min(acc["loads"])) - 1).cast("int")
        return F.when(fits(home), home).otherwise(F.coalesce(F.get(F.filter(onward, fits), F.lit(0)), emptiest))

    def put(acc: Column, cell: Column) -> Column:
        # an aggregate over one element names the chosen shard, so it's found once
        return F.aggregate(F.array(choose(acc, cell)), acc, lambda a, chosen: F.struct(
            F.transform(a["loads"], lambda load, s: F.when(s == chosen, load + cell["bytes"]).otherwise(load))
            .alias("loads"),
            F.concat(a["placed"], F.array(F.struct(cell["cell"].alias("cell"), chosen.alias("shard"))))
            .alias("placed")))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<struct<cell:int,shard:int>>").alias("placed"))
    return starts.select(F.inline(F.aggregate("todo", start, put, lambda acc: acc["placed"])))


def shard_rows(rows: DataFrame, key: str, size: str, salt: str, shards: int,
               cells: int = 16384, slack: float = 0.0005) -> DataFrame:
    """Add ``shard`` and ``slot``: the row's shard and its gapless place there.

    ``rows`` are read twice, so pass a stored table. Null sizes count as zero.
    Slots follow the cells of a shard and the keys within a cell; equal keys are
    numbered in any order.
    """
    placed = rows.withColumn("_cell", ring_cell(key, F.col(salt), cells))
    loads = placed.groupBy(F.col("_cell").alias("cell")).agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count("*").alias("n"))
    loads = stored(loads, "ring-loads")
    owners = place_cells(rows.sparkSession, loads, shards, cells, slack=slack)
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(loads.join(owners, "cell").select(
        F.col("cell").alias("_cell"), "shard",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")), "ring-plan")
    within = F.row_number().over(Window.partitionBy("_cell").orderBy(key, salt)) - 1
    return (placed.withColumn("_within", within).join(plan, "_cell")
            .select(*rows.columns, "shard", (F.col("_before") + F.col("_within")).alias("slot")))
