"""Document quality by attention over passages.

A document is a bag of passages and only the document has a label. Every passage
is encoded, a gated attention network weighs the passages, and the weighted sum
of their encodings is scored; all of it is learnt together from the documents'
labels. So one bad passage can decide about a long document, and no passage
needs a label of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabquant.llm.batches import map_texts, slices

#: Kinds of bytes that are counted: lower case, capitals, digits, blanks, line ends,
#: bytes beyond ASCII, and punctuation marks one by one; the last kind is all else.
MARKS = b".,;:!?'\"()-_/\\#*$%&|<>=+@"
_KIND = np.full(256, 6 + len(MARKS), np.int64)
for _kind, _range in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 11, 12, 13, 32), (10,), range(128, 256))):
    _KIND[list(_range)] = _kind
_KIND[list(MARKS)] = 6 + np.arange(len(MARKS))
KINDS = 7 + len(MARKS)
FEATURES = KINDS + 5


def passage_features(texts: Sequence[str], passage: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of ``passage`` bytes, and the number of passages per text.

    Features are the shares of byte kinds, word length, the shares of repeated and
    of twice running words, and the passage's size. An empty text has one passage of zeros.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(r) for r in raw])
    per_text = np.maximum(-(-sizes // passage), 1)
    data = np.frombuffer(b"".join(raw), np.uint8)
    first = np.cumsum(per_text) - per_text
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(first, sizes) + place // passage
    total = int(per_text.sum())
    kinds = np.bincount(at * KINDS + _KIND[data], minlength=total * KINDS).reshape(total, KINDS)
    length = np.maximum(kinds.sum(1), 1)
    # words: where letters begin after a blank, a line end or the start of a passage
    inside = (_KIND[data] != 3) & (_KIND[data] != 4)
    within = np.zeros(len(data), bool)
    within[1:] = inside[:-1] & (at[1:] == at[:-1])
    starts = np.flatnonzero(inside & ~within)
    made = np.zeros((total, 5))
    if len(starts):
        powers = np.uint64(0x9E3779B97F4A7C15) * (np.arange(1, 65, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
        begun = np.concatenate([[0], starts]) if starts[0] else starts
        offset = np.arange(len(data)) - np.repeat(begun, np.diff([*begun, len(data)]))
        value = (data.astype(np.uint64) + np.uint64(1)) * powers[offset & 63] * inside
        words = np.add.reduceat(value, starts)
        home = at[starts]
        count = np.bincount(home, minlength=total)
        order = np.lexsort((words, home))
        same = (words[order][1:] == words[order][:-1]) & (home[order][1:] == home[order][:-1])
        running = (words[1:] == words[:-1]) & (home[1:] == home[:-1])
        many = np.maximum(count, 1)
        made[:, 0] = np.bincount(at, inside, minlength=total) / many / 10
        made[:, 1] = np.bincount(home[order][1:][same], minlength=total) / many
        made[:, 2] = np.bincount(home[1:][running], minlength=total) / many
        made[:, 3] = count / 100
    made[:, 4] = kinds.sum(1) / passage
    return np.hstack([kinds / length[:, None], made]).astype(np.float32), per_text


def _forward(p: Mapping[str, np.ndarray], x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, gates, attention weights and scores of bags of ``sizes`` passages."""
    first = np.cumsum(sizes) - sizes
    h = np.tanh((x - p["mean"]) / p["scale"] @ p["encode"] + p["shift"])
    t, s = np.tanh(h @ p["value"]), 1 / (1 + np.exp(-(h @ p["gate"])))
    a = (t * s) @ p["attend"]
    a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), sizes))
    a /= np.repeat(np.add.reduceat(a, first), sizes)
    z = np.add.reduceat(a[:, None] * h, first)
    return {"h": h, "t": t, "s": s, "a": a, "z": z, "y": 1 / (1 + np.exp(-(z @ p["out"] + p["bias"])))}


def score_bags(model: Mapping[str, np.ndarray], x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Probability of label 1 per bag of passages."""
    return _forward(model, x, sizes)["y"]


def train(x: np.ndarray, sizes: np.ndarray, labels: np.ndarray, width: int = 16, epochs: int = 60,
          bags: int = 256, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit encoder, gated attention and output by Adam on the documents' log loss."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    p = {"encode": rng.normal(0, 0.2, (FEATURES, width)), "shift": np.zeros(width),
         "value": rng.normal(0, 0.3, (width, width)), "gate": rng.normal(0, 0.3, (width, width)),
         "attend": rng.normal(0, 0.3, width), "out": rng.normal(0, 0.3, width),
         "bias": np.array(np.log(share / (1 - share)))}
    learnt = list(p)
    p |= {"mean": x.mean(0) if len(x) else np.zeros(FEATURES), "scale": x.std(0) + 1e-2 if len(x) else np.ones(FEATURES)}
    first, moments, step = np.cumsum(sizes) - sizes, {k: [0.0, 0.0] for k in learnt}, 0
    for _ in range(epochs if len(set(labels)) > 1 else 0):
        for part in np.array_split(order := rng.permutation(len(sizes)), -(-len(order) // bags)):
            n = sizes[part]
            rows = np.repeat(first[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            xb = x[rows]
            f = _forward(p, xb, n)
            d = (f["y"] - labels[part]) / len(part)
            dz = np.repeat(d[:, None] * p["out"], n, 0)
            da = (dz * (f["h"] - np.repeat(f["z"], n, 0))).sum(1) * f["a"]
            dt = da[:, None] * p["attend"] * f["s"] * (1 - f["t"] ** 2)
            ds = da[:, None] * p["attend"] * f["t"] * f["s"] * (1 - f["s"])
            dh = (dz * f["a"][:, None] + dt @ p["value"].T + ds @ p["gate"].T) * (1 - f["h"] ** 2)
            slope = {"encode": ((xb - p["mean"]) / p["scale"]).T @ dh, "shift": dh.sum(0), "value": f["h"].T @ dt,
                     "gate": f["h"].T @ ds, "attend": (f["t"] * f["s"]).T @ da, "out": f["z"].T @ d, "bias": d.sum()}
            step += 1
            for k in learnt:
                g, m = slope[k] + decay * p[k], moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                p[k] = p[k] - rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return p


def fit(documents: DataFrame, labels: DataFrame, most: int = 6000, longest: int = 64) -> dict[str, np.ndarray]:
    """Train on the texts of at most ``most`` labelled documents, drawn by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label``; null labels are ignored. The documents are
    drawn by their ids alone, and only theirs of all texts are then looked at, each
    where it is read. Of a training document, at most ``longest`` passages evenly spread
    over all of it are learnt from, which bounds what the driver gets; scoring takes all
    passages.
    """
    place = F.xxhash64("doc_id")
    drawn = documents.select("doc_id").join(labels.where("label IS NOT NULL"), "doc_id").select(
        "doc_id", F.col("label").cast("int").alias("label"), place.alias("place")).orderBy("place", "doc_id").limit(most)

    def make():
        def bag(texts, rows):
            bags = [passage_features([t])[0] for t in texts]
            return {"place": rows["place"], "label": rows["label"], "passages": [
                b[np.unique(np.linspace(0, len(b) - 1, longest).astype(int))].ravel().tolist() for b in bags]}
        return bag

    texts = documents.select("doc_id", "text").join(F.broadcast(drawn.dropDuplicates(["doc_id"])), "doc_id")
    rows = map_texts(texts.select("text", "label", "place"), make, "place long, label int, passages array<float>") \
        .toArrow().sort_by("place")
    bags = [np.array(b, np.float32).reshape(-1, FEATURES) for b in rows["passages"].to_pylist()]
    x = np.vstack(bags) if bags else np.zeros((0, FEATURES), np.float32)
    return train(x, np.array([len(b) for b in bags], int), rows["label"].to_numpy().astype(float))


def score(documents: DataFrame, model: Mapping[str, np.ndarray]) -> DataFrame:
    """All columns but ``text``, and ``score``, the probability of label 1, from all passages of whole texts.

    A null text is scored as an empty one. Rows stay where they are read: nothing is joined.
    """
    def run(batches):
        for part in slices(batches, "text", 1 << 18):
            found = score_bags(model, *passage_features([t or "" for t in part.column("text").to_pylist()]))
            yield part.drop_columns("text").append_column("score", pa.array(found, pa.float64()))

    kept = [f for f in documents.schema if f.name != "text"]
    return documents.mapInArrow(run, StructType([*kept, StructField("score", DoubleType())]))
