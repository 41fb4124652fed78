"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``2 r`` bits have a common variant
within ``r`` bits of each. So every distinct fingerprint that may have another near
it emits all its variants within ``r`` bits, one shuffle brings equal variants
together, and the fingerprints that meet there are linked. A variant has few
fingerprints near it, so no group grows with the data, and no link is missed.
"""

from __future__ import annotations

from itertools import accumulate, combinations, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabquant.llm.batches import map_texts
from tabquant.llm.components import connected_components
from tabquant.llm.words import stored


def simhash(text: str, shingle: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint: a bit is set if it is in over half of the shingles' hashes.

    Shingles are runs of ``shingle`` words, repeats included; a shorter text is one
    shingle, a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    cuts = map(slice, starts, [e - 1 for e in ends[shingle - 1:]] or [len(joined)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(seed)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed 64-bit integer."""
    def make():
        return lambda texts, rows: {
            "doc_id": rows["doc_id"],
            "fingerprint": np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return map_texts(documents.select("doc_id", "text"), make, "doc_id long, fingerprint long")


def _with_masks(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each ``fingerprint`` with each ``mask``."""
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    return prints.select("fingerprint", F.explode(F.lit(signed).cast("array<bigint>")).alias("mask"))


def maybe_near(prints: DataFrame, max_distance: int) -> DataFrame:
    """The fingerprints that may have another within ``max_distance`` bits; none that has one is left out.

    With the bits in ``max_distance + 3`` blocks, two near fingerprints have three blocks in
    common. Few others do, so most fingerprints without a near one are told by a few keys each.
    Fingerprints that share a key are only counted, never paired, so many near copies do no harm.
    """
    blocks = max_distance + 3
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(kept) for kept in combinations([(1 << b) - (1 << a) for a, b in pairwise(cuts)], 3)]
    keys = _with_masks(prints, masks).select("fingerprint", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    alike = F.count("*").over(Window.partitionBy("key"))
    return keys.select("fingerprint", alike.alias("alike")).where("alike > 1").select("fingerprint").distinct()


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that tie together all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct values of ``fingerprint``; the distance must be even.
    All fingerprints around one variant lie within ``max_distance`` of each other,
    so tying each to the smallest of them keeps every component whole.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: fingerprints meet half way")
    masks = [sum(1 << b for b in bits) for r in range(max_distance // 2 + 1) for bits in combinations(range(64), r)]
    ball = _with_masks(maybe_near(prints, max_distance), masks).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    first = F.min("fingerprint").over(Window.partitionBy("variant"))
    met = ball.select(F.col("fingerprint").alias("a"), first.alias("b")).where("a != b").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id reachable by links.

    Null texts count as empty; all texts without words share fingerprint zero.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_distance))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = stored(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")
