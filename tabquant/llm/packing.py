"""Packing token sequences: as few of a fixed length as the documents allow.

Packing needs only how many pieces there are of each length, at most one count
per token of a sequence, so the plan is made from that histogram and its cost
doesn't depend on the number of documents. Large lengths are put into groups of
equal cardinality and rounded up to the largest of their group; fillings of a
sequence are then sought among those few sizes; the actual pieces take the
places of their group; and small pieces go where they fit best.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabquant.llm.batches import map_texts
from tabquant.llm.words import stored

#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that are one token of their own wherever they stand.
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(1)
def byte_pair_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(documents: DataFrame, ranks: str | None = None, capacity: int = 1024,
                 end_id: int = 2) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``; the first piece takes the rest.

    ``ranks`` is the encoder's rank file, by default the byte-level BPE in the folder
    that TOKENIZER_DIR names. Returns ``doc_id``, ``piece``, ``start``, ``length``
    and ``ids_crc32``, with ``part`` and ``nth``: the piece is the ``nth`` of its
    length that task ``part`` made. Store the result before using these.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def make():
        encoder, seen, part = byte_pair_encoder(path), Counter(), TaskContext.get().partitionId()

        def encode(text):
            special = any(s in text for s in SPECIAL)
            return encoder.encode(text, allowed_special="all") if special else encoder.encode_ordinary(text)

        def cut(texts, rows):
            made = defaultdict(list)
            for doc_id, text in zip(rows["doc_id"], texts):
                ids = np.array([*encode(text), end_id], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    length = end - start
                    for name, value in (("doc_id", doc_id), ("piece", piece), ("start", start), ("length", length),
                                        ("ids_crc32", zlib.crc32(ids[start:end].tobytes())), ("part", part),
                                        ("nth", seen[length])):
                        made[name].append(value)
                    seen[length] += 1
            return made
        return cut

    return map_texts(documents.select("doc_id", "text"), make, "doc_id long, piece int, start long, "
                     "length long, ids_crc32 long, part int, nth long")


class _Items:
    """Pieces of one group, longest first, as runs of ``[length, first, count]``."""

    def __init__(self, runs):
        self.runs, self.size = deque(runs), runs[0][0]
        self.count = sum(r[2] for r in runs)

    def take(self, n: int) -> tuple[int, int]:
        """Length and first number of ``n`` pieces from the first run, which has as many."""
        run = self.runs[0]
        length, first = run[0], run[1]
        run[1], run[2], self.count = run[1] + n, run[2] - n, self.count - n
        if not run[2]:
            self.runs.popleft()
        return length, first


def _equal_groups(counts: Mapping[int, int], groups: int) -> list[_Items]:
    """Cut the lengths, longest first, into groups of equal cardinality."""
    each = -(-sum(counts.values()) // groups) if counts else 1
    made, runs, room = [], [], each
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            n = min(left, room)
            runs.append([length, first, n])
            first, left, room = first + n, left - n, room - n
            if not room:
                made.append(_Items(runs))
                runs, room = [], each
    return made + ([_Items(runs)] if runs else [])


def _best_filling(groups: list[_Items], room: int) -> list[int]:
    """Group numbers whose sizes fill ``room`` best, larger sizes first; each at most as often as it has pieces."""
    reached, steps = 1, []
    for g, items in enumerate(groups):
        for _ in range(min(items.count, room // items.size)):
            more = reached | (reached << items.size & ((1 << room + 1) - 1))
            if more == reached:
                break
            steps.append((g, reached))
            reached = more
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for g, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(g)
            total -= groups[g].size
    return chosen


def plan_packing(counts: Mapping[int, int], capacity: int, groups: int = 1024,
                 small: float = 0.4) -> Iterator[tuple[int, int, int, int, int]]:
    """Where pieces go: rows of length, first number, count, first sequence and offset.

    The pieces numbered ``first`` to ``first + count - 1`` of a length go to as many
    sequences from the given one on, all at the same offset. ``small`` is the share of
    the capacity up to which pieces aren't grouped but put where they fit best.
    """
    sequences, spaces = 0, defaultdict(list)  # free room to runs of [first sequence, count]
    large = _equal_groups({n: c for n, c in counts.items() if n > small * capacity}, groups)
    while large:
        filling = Counter([0, *_with_first_used(large, capacity)])
        times = min(large[g].count // n for g, n in filling.items())
        while times:
            step = max(1, min([times, *(large[g].runs[0][2] // n for g, n in filling.items())]))
            offset = 0
            for g in filling.elements():
                length, first = large[g].take(step)
                yield length, first, step, sequences, offset
                offset += length
            spaces[capacity - offset].append([sequences, step])
            sequences, times = sequences + step, times - step
        large = [g for g in large if g.count]
    for length in sorted((n for n in counts if n <= small * capacity), reverse=True):
        first, left = 0, counts[length]
        while left:
            room = min((r for r, runs in spaces.items() if r >= length and runs), default=None)
            if room is None:
                n = -(-left // (capacity // length))
                spaces[capacity].append([sequences, n])
                sequences, room = sequences + n, capacity
            run = spaces[room][-1]
            n = min(left, run[1])
            yield length, first, n, run[0], capacity - room
            spaces[room - length].append([run[0], n])
            run[0], run[1] = run[0] + n, run[1] - n
            if not run[1]:
                spaces[room].pop()
            first, left = first + n, left - n


def _with_first_used(groups: list[_Items], capacity: int) -> list[int]:
    """The best filling beside one piece of the first group."""
    groups[0].count -= 1
    chosen = _best_filling(groups, capacity - groups[0].size)
    groups[0].count += 1
    return chosen


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``token_pieces``.

    Only the number of pieces of each length comes to the driver: at most
    ``capacity`` rows, whatever the input.
    """
    made = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = made.select("length", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    bases = stored(bases, "piece-numbers")
    counts = {r.length: r.n for r in bases.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 3] + number.to_numpy() - plan[row, 1], "offset": plan[row, 4]})

    numbered = pieces.join(bases, ["length", "part"]).withColumn(
        "_at", place("length", F.col("nth") + F.col("base")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset")
