"""How likely texts are, by a log-bilinear model trained with noise-contrastive estimation.

The model predicts the next word's class from the two words before it: their
vectors, each weighed by its position, are summed and multiplied with the vectors
of all classes. Every frequent word is a class of its own; other words share a class
by a hash. Within a class, words have their share of the corpus' counts, and one
share is for all words never seen. Both parts sum to one, so scores are proper
log-probabilities.

Counts and vectors are learnt from all training texts. Counts never leave the
executors, apart from the ``heads`` most frequent words. Vectors are trained in one
pass, however large the corpus: each task goes through all its texts from the same
start, and the model is the mean of what the tasks have learnt.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabquant.llm.batches import map_texts, slices
from tabquant.llm.words import stored

#: What ends a text, counted like a word; no word holds a blank.
END = b" "


def tokens_of(text: str) -> list[bytes]:
    """Words with A-Z lower-cased, then the end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def token_ids(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit ids of the tokens of all texts in a row, and the number of tokens of each."""
    lists = [tokens_of(t) for t in texts]
    sizes = np.array([len(tokens) for tokens in lists], np.int64)
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(lists)), np.uint64, sizes.sum()).view(np.int64), sizes


@dataclass
class Classes:
    """Classes of tokens: the sorted ``heads`` have one each, all others one of ``shared`` by their id."""

    heads: np.ndarray
    shared: int

    @property
    def size(self) -> int:
        return len(self.heads) + self.shared

    def of(self, ids: np.ndarray) -> np.ndarray:
        rest = len(self.heads) + ids % self.shared
        if not len(self.heads):
            return rest
        at = np.minimum(np.searchsorted(self.heads, ids), len(self.heads) - 1)
        return np.where(self.heads[at] == ids, at, rest)


def contexts_of(classes: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """The classes of the two tokens before each; ``start`` stands before a text."""
    first = np.cumsum(sizes) - sizes
    before = np.full((len(classes), 2), start, np.int64)
    before[1:, 0], before[2:, 1] = classes[:-1], classes[:-2]
    before[first] = start
    second = first[sizes > 1] + 1
    before[second, 1] = start
    return before


def untrained(share: np.ndarray, width: int = 24, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights to start from, and for each the sum of its squared slopes; ``share`` is the classes' frequency."""
    rng, size = np.random.default_rng(seed), len(share)
    weights = {"context": rng.normal(0, 0.1, (size + 1, width)), "weigh": np.ones((2, width)) * 0.5,
               "target": rng.normal(0, 0.1, (size, width)), "bias": np.log(share)}
    slopes = {f"{k}_slopes": np.full(v.shape, 1e-2) for k, v in weights.items()}
    return {k: v.astype(np.float32) for k, v in (weights | slopes).items()}


def _sums_by(rows: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each group."""
    order = np.argsort(groups.astype(np.min_scalar_type(size)), kind="stable")  # short numbers sort faster
    first = np.flatnonzero(np.diff(groups.take(order), prepend=-1))
    made = np.zeros((size, rows.shape[1]), np.float32)
    made[groups[order[first]]] = np.add.reduceat(rows.take(order, 0), first)
    return made


def train(classes: np.ndarray, before: np.ndarray, size: int, share: np.ndarray | None = None,
          start: dict[str, np.ndarray] | None = None, noise: int = 16, batch: int = 2048, rate: float = 0.1,
          seed: int = 3) -> dict[str, np.ndarray]:
    """Tell true next classes from ``noise`` drawn ones, by AdaGrad, in one pass from ``start``.

    The noise is the classes' frequency ``share``, by default that of ``classes``.
    """
    rng = np.random.default_rng(seed)
    if share is None:
        share = (np.bincount(classes, minlength=size) + 1.0) / (len(classes) + size)
    log_noise, bounds = np.log(share * noise).astype(np.float32), np.cumsum(share)
    p = {k: v.copy() for k, v in (start or untrained(share)).items()}
    order = rng.permutation(len(classes))
    for part in np.array_split(order, max(len(order) // batch, 1)) if len(order) else []:
        drawn = np.minimum(np.searchsorted(bounds, rng.random(noise * 8)), size - 1)
        own, first, second = classes[part], before[part, 0], before[part, 1]
        one, two = p["context"].take(first, 0), p["context"].take(second, 0)
        predicted = one * p["weigh"][0] + two * p["weigh"][1]
        own_target, drawn_target = p["target"].take(own, 0), p["target"][drawn]
        true = np.einsum("ij,ij->i", predicted, own_target) + p["bias"][own] - log_noise[own]
        false = predicted @ drawn_target.T
        false += p["bias"][drawn] - log_noise[drawn]
        # slopes of the log loss; the drawn ones are shared by the batch
        d_true = 1 / (1 + np.exp(-np.clip(true, -30, 30))) - 1
        with np.errstate(over="ignore"):  # one over infinity is the right limit
            np.exp(np.negative(false, out=false), out=false)
        false += 1
        d_false = np.divide(np.float32(1 / 8), false, out=false)
        d_predicted = d_true[:, None] * own_target + d_false @ drawn_target
        target = _sums_by(d_true[:, None] * predicted, own, size)
        np.add.at(target, drawn, d_false.T @ predicted)
        slopes = {"target": target,
                  "bias": np.bincount(own, d_true, size) + np.bincount(drawn, d_false.sum(0), size),
                  "context": _sums_by(d_predicted, first, size + 1) * p["weigh"][0]
                  + _sums_by(d_predicted, second, size + 1) * p["weigh"][1],
                  "weigh": np.stack([(d_predicted * one).sum(0), (d_predicted * two).sum(0)])}
        for k, slope in slopes.items():
            slope = (slope / len(part) ** 0.5).astype(np.float32)
            p[f"{k}_slopes"] += slope ** 2
            p[k] -= rate * slope / np.sqrt(p[f"{k}_slopes"])
    return p


def train_on_all(training: DataFrame, classes: Classes, share: np.ndarray, tokens: int,
                 task_tokens: int = 1_000_000) -> dict[str, np.ndarray]:
    """Train on every ``text`` once, in Spark tasks of about ``task_tokens`` or more.

    Only sums of the weights, whose number is fixed, reach the driver.
    """
    model = untrained(share)
    schema = pa.schema([("place", pa.int32()), ("total", pa.float64()), ("n", pa.int64())])

    def learn(batches):
        own, n = model, 0
        for k, part in enumerate(slices(batches, "text", 1 << 20)):
            ids, sizes = token_ids([t or "" for t in part.column("text").to_pylist()])
            found = classes.of(ids)
            own = train(found, contexts_of(found, sizes, classes.size), classes.size, share, own, seed=k)
            n += len(ids)
        if n:
            flat = np.concatenate([v.ravel() for v in own.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * n), pa.array(np.full(len(flat), n))],
                schema=schema)

    means = (training.select("text").coalesce(max(tokens // task_tokens, 1)).mapInArrow(learn, "place int, total double, n long")
             .groupBy("place").agg((F.sum("total") / F.sum("n")).alias("mean")).collect())
    if not means:
        return model
    flat = np.zeros(len(means), np.float32)
    flat[[r.place for r in means]] = [r["mean"] for r in means]
    cuts = np.cumsum([v.size for v in model.values()])[:-1]
    return {k: part.reshape(v.shape) for (k, v), part in zip(model.items(), np.split(flat, cuts))}


class ClassScores:
    """Log-probabilities of classes after their contexts, normalised over all classes.

    The sum over all classes depends on the context alone, so it is worked out once
    for every context that occurs and kept.
    """

    def __init__(self, model: dict[str, np.ndarray]):
        self.target, self.bias = model["target"], model["bias"]
        self.first, self.second = (model["context"] * w for w in model["weigh"])
        self.sums = np.full(len(self.first) ** 2, np.nan)

    def of(self, classes: np.ndarray, before: np.ndarray, block: int = 1 << 14) -> np.ndarray:
        context = before[:, 0] * len(self.first) + before[:, 1]
        new = np.unique(context[np.isnan(self.sums[context])])
        for a in range(0, len(new), 2048):
            part = new[a:a + 2048]
            scores = self._expected(part) @ self.target.T + self.bias
            top = scores.max(1)
            self.sums[part] = top + np.log(np.exp(scores - top[:, None]).sum(1))
        made = -self.sums[context]
        for a in range(0, len(classes), block):
            own = classes[a:a + block]
            made[a:a + block] += np.einsum("ij,ij->i", self._expected(context[a:a + block]), self.target[own]) + self.bias[own]
        return made

    def _expected(self, context: np.ndarray) -> np.ndarray:
        return self.first[context // len(self.first)] + self.second[context % len(self.first)]


def score_texts(documents: DataFrame, heads: int = 384, shared: int = 128) -> DataFrame:
    """Score whole texts by a model of those that aren't held out.

    Takes ``doc_id``, ``text`` and the boolean ``held_out`` (null counts as true).
    Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (log10, by token counts alone) and ``score`` (log10, by the model). A null text is
    empty and has the end as its only token. Repeated rows are scored one by one.
    """
    documents = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    training = documents.where("NOT held_out")

    def count():
        def counted(texts, rows):
            token, n = np.unique(token_ids(texts)[0], return_counts=True)
            return {"token": token, "n": n}
        return counted

    counts = stored(map_texts(training.select("text"), count, "token long, n long")
                    .groupBy("token").agg(F.sum("n").alias("c")), "token-counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = sorted((r.token, r.c) for r in counts.orderBy(F.desc("c"), "token").limit(heads).collect())
    head_counts = np.array([c for _, c in frequent], np.int64)
    classes = Classes(np.array([t for t, _ in frequent], np.int64), shared)
    rare = counts.where(~F.col("token").isin([t for t, _ in frequent])) if frequent else counts
    # a token never seen may fall into any shared class, where it counts as one more
    mass = np.concatenate([head_counts + 1.0, np.ones(shared)])
    for r in rare.groupBy(F.pmod("token", F.lit(shared)).alias("k")).agg(F.sum(F.col("c") + 1).alias("m")).collect():
        mass[len(frequent) + r.k] += r.m

    log_mass = np.log(mass)
    model = train_on_all(training, classes, mass / mass.sum(), total.n)

    def score():
        scores = ClassScores(model)

        def scored(texts, rows):
            ids, sizes = token_ids(texts)
            found, first = classes.of(ids), np.cumsum(sizes) - sizes
            head = found < len(head_counts)
            known = np.append(head_counts, 0)[np.where(head, found, -1)]
            logs = scores.of(found, contexts_of(found, sizes, classes.size)) - log_mass[found]
            return {"doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": sizes,
                    "n_heads": np.add.reduceat(head.astype(np.int64), first),
                    "head_counts": np.add.reduceat(np.log(known + 1), first), "classes": np.add.reduceat(logs, first),
                    "rare": [part[~own] for part, own in zip(np.split(ids, first[1:]), np.split(head, first[1:]))]}
        return scored

    texts = map_texts(documents, score, "doc_id long, held_out boolean, n_tokens long, n_heads long, "
                      "head_counts double, classes double, rare array<long>")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rest = (texts.select("row", F.explode("rare").alias("token")).join(rare, "token")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log(F.col("c") + 1)).alias("rare_counts")))
    logs = F.col("head_counts") + F.coalesce("rare_counts", F.lit(0.0))
    return texts.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_heads") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        ((logs - F.col("n_tokens") * float(np.log(total.n + total.v + 1))) / float(np.log(10))).alias("base_score"),
        ((logs + F.col("classes")) / float(np.log(10))).alias("score"))
