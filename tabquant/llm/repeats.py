"""Removal of long passages that occur more than once in a corpus.

The longest previous factor of a place in a text is the longest string there
that also starts earlier in the corpus; where it reaches ``length`` bytes, the
passage is a later copy. Only suffixes that can reach that length are put in
order, and only by their first ``length`` bytes, under a 64-bit name beside the 64 bits of their anchor:

1. Every string of ``length`` bytes has an anchor, the smallest hash of the
   shorter strings inside it, so equal strings have equal anchors. Places that
   share an anchor form a run, named with all bytes around it. Anchors are counted
   first, by themselves; most occur once, and their runs never leave the task.
2. Runs equal in all their bytes are copies as a whole; one of them stands for all.
3. Runs that share only the anchor are compared place by place: the places of
   one name are a stretch of the suffix order, and the earliest has no previous factor.

Every step is a grouping with partial sums or a join, so a passage in a third of
all texts never gathers in one task.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabquant.llm.batches import map_texts
from tabquant.llm.words import discard, stored
from tabquant.session import new_work_folder

_BASE = 0x9E3779B97F4A7C15
#: Size of the filter of repeated anchors: 32 MB.
FILTER_BITS = 1 << 28
#: Mixes a run's place into the key of its document; small enough for a place of 31 bits not to overflow.
RUN_FACTOR = 0x9E3779B1
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, up to ``2 ** bits``."""
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full((1 << bits) + 1, base, np.uint64)
        factors[0] = 1
        made.append(np.cumprod(factors, dtype=np.uint64))
    return made[0], made[1]


class _Names:
    """64-bit names of any strings in ``data``, equal for equal strings."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * power[:len(data)], out=self.sums[1:])

    def mixed(self, sums: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        name = sums * inverse
        name ^= name >> np.uint64(32)
        name *= np.uint64(0xD6E8FEB86659FD93)
        return name ^ (name >> np.uint64(32))

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.mixed(self.sums[ends] - self.sums[starts], self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """Names of the strings of ``length`` bytes from every place on."""
        n = max(len(self.sums) - length, 0)
        return self.mixed(self.sums[length:] - self.sums[:n], self.inverse[:n])


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the size of each."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw], np.int64)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_runs(texts: list[str], length: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of places whose strings of ``length`` bytes share one anchor.

    Returns the text's number, the first place, the number of places, and the
    names of the anchor and of all bytes that the run's strings span.
    """
    data, sizes = _joined(texts)
    if len(data) < length:
        return {n: np.zeros(0, np.int64) for n in ("text", "start", "count", "anchor", "context")}
    names = _Names(data)
    grams = names.all(gram)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_least_of_each(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    places = np.arange(len(anchors))
    places = places[np.repeat(ends, sizes)[:len(anchors)] - places >= length]
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(anchors[places]) != 0) | (np.diff(places) != 1)
    first = np.flatnonzero(new)
    count = np.diff([*first, len(places)])
    start = places[first]
    text = np.searchsorted(ends, start, "right")
    return {"text": text, "start": start - (ends - sizes)[text], "count": count,
            "anchor": grams[anchors[start]].view(np.int64),
            "context": names.at(start, start + count + length - 1).view(np.int64)}


def _filter_of(names: DataFrame, name: str) -> Broadcast:
    """A filter of :data:`FILTER_BITS` that lets all 64-bit ``names`` pass, and few others.

    It is as large for any corpus. It spares shuffling most rows with other names; what
    slips through, more as a corpus grows, is left out by a join.
    """
    bit = F.pmod(name, F.lit(FILTER_BITS)) + 1  # bitmap functions count from 1
    parts = names.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    passing = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts:
        passing[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return names.sparkSession.sparkContext.broadcast(passing)


def _passes(passing: Broadcast, names: np.ndarray) -> np.ndarray:
    bit = names % FILTER_BITS
    return passing.value[bit >> 3] >> (bit & 7) & 1 > 0


def repeated_anchors(texts: DataFrame, length: int, gram: int, work: str) -> DataFrame:
    """The anchors of more than one run, stored in the folder ``work``."""
    def find():
        def anchors(texts, rows):
            found, n = np.unique(anchored_runs(texts, length, gram)["anchor"], return_counts=True)
            return {"anchor": found, "n": n}
        return anchors

    found = map_texts(texts.select("text"), find, "anchor long, n long")
    return stored(found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "shared-anchors", work)


def later_copies(keyed: DataFrame, length: int, gram: int, keep_first: bool) -> DataFrame:
    """``doc`` and ``places``: where strings of ``length`` bytes start that occur elsewhere.

    ``keyed`` has ``doc`` (a key of the row), ``doc_id`` and ``text``. With
    ``keep_first``, the earliest place of each string, by ``doc_id``, is left out.
    """
    work = new_work_folder(keyed.sparkSession, "repeats")
    shared = repeated_anchors(keyed, length, gram, work)
    passing = _filter_of(shared, "anchor")

    def find():
        def runs(texts, rows):
            found = anchored_runs(texts, length, gram)
            may = _passes(passing, found["anchor"])
            found = {name: values[may] for name, values in found.items()}
            text = found.pop("text")
            return found | {"doc": np.array(rows["doc"], np.int64)[text],
                            "doc_id": [rows["doc_id"][t] for t in text.tolist()]}
        return runs

    runs = map_texts(keyed, find, "doc_id long, doc long, start int, count int, anchor long, context long")
    runs = stored(runs.join(shared, "anchor", "left_semi"), "shared-runs", work)
    passing.destroy()  # nothing reads it again
    place = F.struct("doc_id", "doc", "start")
    contexts = stored(runs.groupBy("anchor", "context").agg(
        F.min(F.struct("doc_id", "doc", "start", "count")).alias("first"), F.count("*").alias("n")), "run-contexts", work)
    copied = contexts.where("n > 1").select("anchor", "context", F.struct("first.doc_id", "first.doc", "first.start").alias("first"))
    whole = runs.join(copied, ["anchor", "context"])
    if keep_first:
        whole = whole.where(~place.eqNullSafe(F.col("first")))
    differing = stored(contexts.groupBy("anchor").agg(F.count("*").alias("k")).where("k > 1").select("anchor"),
                       "differing-anchors", work)
    # texts stay where they are read: the runs to compare are found there again, by a filter
    compared = _filter_of(contexts.join(differing, "anchor", "left_semi").select(
        F.col("first.doc").bitwiseXOR(F.col("first.start").cast("long") * RUN_FACTOR).alias("run")), "run")

    def spell():
        def names(texts, rows):
            data, sizes = _joined(texts)
            found, doc = anchored_runs(texts, length, gram), np.array(rows["doc"], np.int64)
            # a run that slips through is a copy of one that is compared, or unlike all others; neither changes the result
            may = _passes(compared, doc[found["text"]] ^ (found["start"] * RUN_FACTOR))
            text, start, count, anchor = (found[n][may] for n in ("text", "start", "count", "anchor"))
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start, text = np.repeat(start, count) + within, np.repeat(text, count)
            at = start + (np.cumsum(sizes) - sizes)[text]
            return {"anchor": np.repeat(anchor, count), "name": _Names(data).at(at, at + length).view(np.int64), "start": start,
                    "doc": doc[text], "doc_id": [rows["doc_id"][t] for t in text.tolist()]}
        return names

    suffixes = stored(map_texts(keyed, spell, "anchor long, name long, doc_id long, doc long, start int"), "suffix-names", work)
    compared.destroy()
    string = ["anchor", "name"]
    twice = _filter_of(suffixes.groupBy("name").count().where("count > 1"), "name")

    def repeated(batches):
        for batch in batches:
            yield batch.filter(pa.array(_passes(twice, batch.column("name").to_numpy())))

    suffixes = suffixes.mapInArrow(repeated, suffixes.schema)
    if keep_first:
        ordered = suffixes.groupBy(*string).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
        single = suffixes.join(stored(ordered, "repeated-names", work), string).where(~place.eqNullSafe(F.col("first")))
    else:
        ordered = suffixes.groupBy(*string).count().where("count > 1").select(*string)
        single = suffixes.join(stored(ordered, "repeated-names", work), string, "left_semi")
    found = whole.select("doc", "start", "count").unionByName(single.select("doc", "start", F.lit(1).alias("count")))
    places = stored(found.groupBy("doc").agg(F.collect_set(F.struct("start", "count")).alias("places")), "repeated-places")
    discard(keyed.sparkSession, work)
    return places


def remove_repeats(documents: DataFrame, length: int = 200, gram: int = 100, keep_first: bool = True,
                   whole_characters: bool = True) -> DataFrame:
    """Cut every passage of at least ``length`` bytes that occurs more than once.

    Takes ``doc_id``, ``text`` and any other columns. Returns ``row`` (all columns but
    the text), ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of runs removed. With ``keep_first``, the earliest copy
    by ``doc_id`` stays; without, all go. ``whole_characters`` also drops what is
    left of a character that a cut went through. A null text is empty, texts under
    ``length`` bytes stay whole, and rows equal in id and text are copies of each
    other, of which ``keep_first`` keeps one place in each.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    places = later_copies(keyed, length, gram, keep_first)
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    rows = documents.select(F.xxhash64("doc_id", "text").alias("doc"), rest.alias("row"), "text").join(places, "doc", "left")
    schema = StructType([rows.schema["row"], *StructType.fromDDL(
        "kept binary, n_bytes long, n_removed long, n_spans long")])

    def cut():
        def clean(texts, given):
            made = defaultdict(list, row=given["row"])
            for text, spans in zip(texts, given["places"]):
                data = raw = text.encode("utf-8", "surrogatepass")
                removed = runs = 0
                if spans:
                    start, count = np.array([(s["start"], s["count"]) for s in spans], np.int64).T
                    edges = np.bincount(start, minlength=len(raw) + 1) - np.bincount(
                        start + count + length - 1, minlength=len(raw) + 1)
                    gone = np.cumsum(edges)[:-1] > 0
                    data = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    if whole_characters:
                        data = data.decode("utf-8", "ignore").encode()
                for name, value in (("kept", data), ("n_bytes", len(raw)), ("n_removed", removed), ("n_spans", runs)):
                    made[name].append(value)
            return {n: made[n] for n in schema.names}
        return clean

    return map_texts(rows, cut, schema)
