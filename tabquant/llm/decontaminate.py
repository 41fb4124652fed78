"""Documents that hold a benchmark item, also with many small edits.

Comparing every item with every place of every document by edit distance would
be far too much. Random walks find the places worth comparing: a walk reads a byte at
each step and either stays or moves on, by a coin that depends on the step and on the
byte. After an edit, two walks soon read in step again, so texts that are a few edits
apart give readings that differ in few steps (the embedding of Chakraborty, Goldenberg
and Koucky). A sample of the steps is the key of a place. As walks start at every place
of an item, at least one of them nearly always gives the same key as in an edited copy.
Up to 64 bytes of the item around that place are compared first, for many places at
once; where they are close, the exact edit distance of the whole item decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from tabquant.llm.batches import map_texts
from tabquant.llm.words import stored

#: Least bytes of an item, the steps of its walks and how many of them are sampled.
WALKS = ((64, 20, 9), (24, 12, 6), (6, 4, 3), (1, 1, 1))
#: Walks with coins of their own; each costs a pass over the texts.
REPEATS = 2
_PIECE, _STEP, _SLACK = 64, 32, 12


def plain_bytes(text: str) -> bytes:
    """The text with A-Z lower-cased and single spaces between words."""
    return b" ".join(text.encode("utf-8", "surrogatepass").lower().split())


def edit_distance_within(item: bytes, text: bytes) -> int:
    """The least number of byte edits between ``item`` and any part of ``text``.

    One column of the table is kept as two bit sets, of steps up and down.
    """
    if item in text:
        return 0
    places: dict[int, int] = defaultdict(int)
    for i, b in enumerate(item):
        places[b] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    least = distance
    for b in text:
        same = places.get(b, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & every, up & level
        distance += bool(rise & last) - bool(fall & last)
        least = min(least, distance)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~(same | down | rise) & every, rise & (same | down)
    return least


def walk_keys(text: np.ndarray, steps: int, sampled: int, repeat: int, block: int = 1 << 15) -> np.ndarray:
    """The key of the walk from every place on; those that leave the text have no meaning.

    Walks are followed backwards, all at once: from a step on, a place has the key of the
    next step at the same or the next place, together with its own byte if that step counts.
    """
    draw = np.random.default_rng([steps, repeat])
    coins = draw.integers(0, 1 << 32, 256, np.uint32)  # bit i of a byte's number is its coin at step i
    coins ^= (coins ^ ~coins << np.uint32(1)) & np.uint32(0xAAAAAA)  # no byte holds a walk up for long
    spread = ((np.arange(sampled) + draw.random(sampled)) * steps / sampled).astype(int).tolist()
    counts = dict(zip(spread, draw.integers(0, 1 << 32, sampled, np.uint32) | 1))
    keys = np.empty(len(text), np.uint32)
    for a in range(0, len(text), block):  # a block stays in the processor's cache
        here = coins.take(text[a:a + block + steps])
        key = np.zeros(len(here) + 1, np.uint32)
        for step in reversed(range(steps)):
            moves = ((here << np.uint32(31 - step)).view(np.int32) >> 31).view(np.uint32)
            moves &= key[1:] ^ key[:-1]
            key[:-1] ^= moves
            if step in counts:
                key[:-1] ^= here * counts[step]
        keys[a:a + block] = key[:min(block, len(text) - a)]
    return keys


class ItemIndex:
    """Places of all items by the keys of their walks, and pieces of the items to compare texts with."""

    def __init__(self, items: Sequence[tuple[int, str]], most_edits: float):
        self.items = [(i, t) for i, t in ((i, plain_bytes(t)) for i, t in items) if t]
        self.most_edits = most_edits
        sizes = np.array([len(t) for _, t in self.items], np.int64)
        data = b"".join(b"\t" + t for _, t in self.items) + b"\t" * (_PIECE + 16)
        self.data = np.frombuffer(data, np.uint8)
        self.first = np.cumsum(sizes + 1) - sizes
        self.tables = {}
        below = np.inf
        for least, steps, sampled in WALKS:
            own = (sizes >= least) & (sizes < below)
            below = least
            if not own.any():
                continue
            places = np.concatenate([np.arange(f, f + n - steps + 1) for f, n in zip(self.first[own], sizes[own])])
            for repeat in range(REPEATS):
                keys = walk_keys(self.data, steps, sampled, repeat)[places]
                order = np.argsort(keys, kind="stable")
                bits = np.uint32(32 - min(max(16, (len(keys) * 16).bit_length()), 28))
                seen = np.zeros(1 << (32 - int(bits)), bool)
                seen[keys >> bits] = True
                self.tables[steps, sampled, repeat] = keys[order], places[order], seen, bits
        # pieces start at every 32nd byte of an item, the last one ends with it
        self.pieces = np.maximum(-(-(sizes - _PIECE) // _STEP), 0) + 1
        self.first_piece = np.cumsum(self.pieces) - self.pieces
        self.item = item = np.repeat(np.arange(len(sizes)), self.pieces)
        inside = (np.arange(len(item)) - self.first_piece[item]) * _STEP
        self.starts = self.first[item] + np.minimum(inside, np.maximum(sizes[item] - _PIECE, 0))
        self.lengths = np.minimum(sizes[item], _PIECE)
        self.same = np.zeros((len(item), 64), np.uint64)
        for bit in range(_PIECE):
            has = np.flatnonzero(self.lengths > bit)
            self.same[has, self.data[self.starts[has] + bit] & 63] |= np.uint64(1 << bit)

    def candidates(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Numbers of items and the place at which each may start; ``data`` starts and ends with fillers."""
        text = np.frombuffer(data, np.uint8)
        for walk, (keys, places, seen, bits) in self.tables.items():
            found = walk_keys(text, *walk)
            at = np.flatnonzero(seen[found >> bits])
            low, high = np.searchsorted(keys, found[at], "left"), np.searchsorted(keys, found[at], "right")
            at, low, many = at[high > low], low[high > low], (high - low)[high > low]
            part = np.cumsum(many) // (1 << 14)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(at)]
            for a, b in zip(cuts, cuts[1:]):
                n = many[a:b]
                place = np.repeat(at[a:b], n)
                own = places[np.repeat(low[a:b] - np.cumsum(n) + n, n) + np.arange(len(place))]
                item = np.searchsorted(self.first, own, "right") - 1
                middle = (own - self.first[item] + walk[0] // 4 - _PIECE // 2 + _STEP // 2) // _STEP
                piece = self.first_piece[item] + np.clip(middle, 0, self.pieces[item] - 1)
                # where a piece of the item would start; neighbouring places mostly say the same
                start, piece = np.divmod(np.unique((place - own + self.starts[piece]) * len(self.item) + piece), len(self.item))
                near = self._near(text, start, piece)
                start, piece = start[near], piece[near]
                item = self.item[piece]
                yield from zip(item.tolist(), (start - self.starts[piece] + self.first[item]).tolist())

    def _near(self, text: np.ndarray, start: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the text from about ``start`` on is close to the piece of an item.

        The columns of ``edit_distance_within``, for all places at once. Bytes are told
        apart by six bits, which can only make a distance smaller.
        """
        at = start - _SLACK
        length = self.lengths[piece]
        last, row, one = (length - 1).astype(np.uint64), piece * 64, np.uint64(1)
        up, down = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), np.uint64)
        distance = length.copy()
        least = length.copy()
        same_of, symbols = self.same.ravel(), text & 63
        for step in range(_PIECE + 2 * _SLACK):
            same = same_of[row + symbols.take(at + step, mode="clip")]
            level = (((same & up) + up) ^ up) | same
            rise, fall = down | ~(level | up), up & level
            distance += ((rise >> last & one).astype(np.int64) - (fall >> last & one).astype(np.int64))
            np.minimum(least, distance, out=least)
            rise, fall, same = rise << one, fall << one, same | down
            up, down = fall | ~(same | rise), rise & same
        # the edits of an item may lie closer together here than on the whole
        return least <= np.ceil((self.most_edits * 1.25 + 0.08) * length)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, most_edits: float = 0.2,
                      block: int = 10_000) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` of all documents that hold an item.

    An item is held if some part of the text is within ``most_edits`` edits per byte
    of it, blanks and the case of A-Z aside. Items are taken ``block`` at a time,
    each block against all documents, so no task holds more of them. Null and blank
    texts and items match nothing; an item id that occurs twice is found for each of
    its texts, with the least distance.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().orderBy("item_id", "text")
    blocks, part = [], []
    for row in items.toLocalIterator():
        part.append((row.item_id, row.text))
        if len(part) == block:
            blocks.append(part)
            part = []

    def against(block_items):
        def make():
            index = ItemIndex(block_items, most_edits)

            def match(texts, rows):
                made = {"doc_id": [], "item_id": [], "distance": []}
                lists = [plain_bytes(t) for t in texts]
                every = b"\n" + b"\n".join(lists) + b"\n" * 17
                ends = np.cumsum([len(t) + 1 for t in lists])
                spots = defaultdict(set)
                for n, start in index.candidates(every):
                    spots[n].add(start)
                best: dict[tuple[int, int], int] = {}
                for n, starts in spots.items():
                    item_id, item = index.items[n]
                    edits = int(most_edits * len(item))
                    windows: list[list[int]] = []
                    for start in sorted(starts):
                        if windows and start - edits <= windows[-1][1]:
                            windows[-1][1] = start + len(item) + edits
                        else:
                            windows.append([start - edits, start + len(item) + edits])
                    for begin, end in windows:
                        # a window may reach into several texts
                        doc = int(np.searchsorted(ends, max(begin, 0), "right"))
                        while doc < len(lists) and ends[doc] - len(lists[doc]) < end:
                            first = int(ends[doc]) - len(lists[doc])
                            distance = edit_distance_within(item, lists[doc][max(begin - first, 0):end - first])
                            if distance <= edits:
                                best[doc, item_id] = min(distance, best.get((doc, item_id), distance))
                            doc += 1
                for (doc, item_id), distance in best.items():
                    for name, value in zip(made, (rows["doc_id"][doc], item_id, distance)):
                        made[name].append(value)
                return made
            return match
        return map_texts(documents.select("doc_id", "text"), make, "doc_id long, item_id long, distance int")

    found = [stored(against(b), "benchmark-matches") for b in [*blocks, part]]
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg({"distance": "min"}).withColumnRenamed(
        "min(distance)", "distance")
