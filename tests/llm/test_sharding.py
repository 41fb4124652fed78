"""Sharding: near equal bytes, gapless places, and few rows that move."""

from collections import defaultdict

from pyspark.sql import functions as F

from tabquant.llm.sharding import shard_rows


def sharded(rows, shards):
    return shard_rows(rows, "id", "size", "salt", shards)


def test_balance_places_and_movement(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 50 > 0, F.col("id")).alias("id"), (F.pmod(F.xxhash64("id"), F.lit(900)) + 8).alias("size"),
        F.xxhash64("id", F.lit(1)).alias("salt"))
    before = sharded(rows, 8).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in before:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert len(before) == 60_000 and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= 1.002 * sum(sizes.values()) / 8
    home = {r.salt: r.shard for r in before}
    moved = sum(home[r.salt] != r.shard for r in sharded(rows, 9).collect())
    assert moved < 0.5 * len(before)  # dealing anew would move eight ninths


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, 9, None), (2, 10**12, 7)], "id long, size long, salt long")
    found = sharded(rows, 4).collect()
    places = [(r.shard, r.slot) for r in found]
    assert len(found) == len(set(places)) == 4
    assert sharded(rows.limit(0), 4).count() == 0
