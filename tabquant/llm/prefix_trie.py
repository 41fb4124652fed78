"""A trie of conversations: which opening turns they share, and what sharing them saves.

Conversations are grouped by the digests of successive blocks of turns first. Where all
conversations of a group go on with the same block, the block's turns are read from one
of them; only where siblings diverge are single turns compared. A node belongs to its
smallest conversation. The nodes of one conversation are the end of its path, so the
sum over a subtree is that of its members' own nodes, less those above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabquant.llm.words import stored, words_of
from tabquant.operators.running import running_sums, store_in_order

DIGEST = "decimal(38,0)"


def _turn_code(*parts: str) -> Column:
    """92 bits of a turn and its place; a sequence of turns is named by the sum of its codes."""
    high, low = F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts)
    return (high.cast("decimal(20,0)") * F.lit(2**28).cast("decimal(9,0)")
            + F.pmod(low, F.lit(2**28)).cast("decimal(9,0)")).cast("decimal(28,0)")


def _turns_and_blocks(turns: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Every turn with its place and code; every block of turns with the digest of what stands before it."""
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    small = filled.select("*", F.size(words_of(F.col("text"))).cast("long").alias("words"), F.lit(1).alias("one"),
                          F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"))
    ordered = store_in_order(small, ["conv_id", "turn", "role", "text"], keep=["conv_id", "words", "one", "a", "b"])
    placed = stored(running_sums(ordered, ["conv_id"], ["one"]).select(
        "conv_id", F.floor((F.col("one_upto") - 1) / block).alias("block"), F.col("one_upto").alias("depth"), "words",
        _turn_code("one_upto", "a", "b").alias("code")), "trie-turns")
    sums = placed.groupBy("conv_id", "block").agg(F.sum("code").cast(DIGEST).alias("code"), F.count("*").alias("n"))
    blocks = running_sums(store_in_order(sums, ["conv_id", "block"]), ["conv_id"], ["code"])
    return placed, stored(blocks.select("conv_id", "block", "code", "n", (F.col("code_upto") - F.col("code"))
                                        .cast(DIGEST).alias("before")), "trie-blocks")


def _steps(turns: DataFrame, blocks: DataFrame) -> DataFrame:
    """The turns that nodes are made of: one conversation's for a block that a whole group shares, else all."""
    groups = blocks.groupBy("block", "before").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("members"),
        ((F.min("code") == F.max("code")) & (F.min("n") == F.max("n"))).alias("alike"))
    chosen = blocks.join(groups, ["block", "before"]).where(~F.col("alike") | (F.col("conv_id") == F.col("first")))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    steps = turns.join(chosen.select("conv_id", "block", "before", "alike", "members"), ["conv_id", "block"])
    digest = (F.col("before") + F.sum("code").over(inside)).cast(DIGEST)
    return stored(steps.withColumn("digest", digest).select(
        "conv_id", "block", "before", "alike", F.when(F.col("alike"), F.col("members")).otherwise(1).alias("members"),
        "depth", "digest", (F.col("digest") - F.col("code")).cast(DIGEST).alias("parent"), "words"), "trie-steps")


def _hash_lists(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's pieces, which arrive in order, joined by commas."""
    node, digest = None, None
    for batch in pieces:
        done = []
        for depth, name, ids in zip(batch.depth, batch.digest, batch.ids):
            if (depth, name) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, name), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["depth", "digest", "ends"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "digest", "ends"])


def _ends(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each node where conversations end, the hash of their ids in ascending order."""
    last = blocks.groupBy("conv_id").agg(F.sum("n").alias("depth"), F.sum("code").cast(DIGEST).alias("digest"))
    ends = conversations.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("digest", F.lit(0).cast(DIGEST)).alias("digest"))
    ordered = store_in_order(ends, ["depth", "digest", "conv_id"])
    pieces = ordered.groupBy("depth", "digest", F.shiftright("_row", 12).alias("piece")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    together = pieces.withColumn("digest", F.col("digest").cast("string")).repartition("depth", "digest")
    hashed = together.sortWithinPartitions("depth", "digest", "piece").mapInPandas(
        _hash_lists, "depth long, digest string, ends string")
    return hashed.withColumn("digest", F.col("digest").cast(DIGEST))


def prefix_trie(turns: DataFrame, conversations: DataFrame, block: int = 4) -> DataFrame:
    """One row per distinct sequence of opening turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn`` (null first), equal ones by role and text, and a null role or text is
    empty. A repeated row is a turn of its own. ``conversations`` names in ``conv_id``
    all conversations, also those without turns; rows with a null ``conv_id`` are left
    out, other columns don't matter. No conversations give no rows.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (of the subtree), ``saved_tokens`` (words that the
    subtree's nodes need not repeat for their other members) and ``ends_sha256`` (of the
    ids of the conversations that end at the node).
    """
    conversations = stored(conversations.select("conv_id").union(turns.select("conv_id")).where(
        "conv_id is not null").distinct(), "trie-conversations")
    turns, blocks = _turns_and_blocks(turns, block)
    steps = _steps(turns, blocks)

    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast(DIGEST).alias("digest"), "conv_id", "n_convs",
        F.lit(None).cast(DIGEST).alias("parent"), F.lit(0).cast("long").alias("words"))
    nodes = stored(root.unionByName(steps.groupBy("depth", "digest").agg(
        F.min("conv_id").alias("conv_id"), F.sum("members").alias("n_convs"), F.max("parent").alias("parent"),
        F.max("words").alias("words"))), "trie-nodes")
    node = ["depth", "digest"]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("digest")).agg(
        F.count("*").alias("n_children"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("digest").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    family = nodes.join(children, node, "left").join(above, ["depth", "parent"], "left").select(
        *node, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.col("n_children").isNull().cast("long").alias("leaf"))
    nodes = store_in_order(family, ["conv_id", "depth"])

    sums = lambda *by: [F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")]
    own = stored(nodes.groupBy("conv_id").agg(*sums()), "trie-own-nodes")
    shared = blocks.join(own, "conv_id").groupBy("block", "before").agg(*sums())
    members = (steps.where("alike").join(shared, ["block", "before"]).select(*node, "saved", "leaf")
               .unionByName(steps.where("not alike").join(own, "conv_id").select(*node, "saved", "leaf"))
               .groupBy(*node).agg(*sums())
               .unionByName(own.agg(*sums()).select(F.lit(0).cast("long").alias("depth"),
                                                    F.lit(0).cast(DIGEST).alias("digest"), "saved", "leaf")))
    members = members.withColumnsRenamed({"saved": "members_saved", "leaf": "members_leaf"})
    below = lambda value: (F.col(f"members_{value}") - (F.col(f"{value}_upto") - F.col(value))).cast("long")
    return (running_sums(nodes, ["conv_id"], ["saved", "leaf"]).join(members, node)
            .join(_ends(blocks, conversations), node, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", below("leaf").alias("n_leaves"),
        below("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
