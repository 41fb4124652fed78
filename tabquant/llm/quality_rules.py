"""Quality rules whose cutoffs carry a guarantee on good texts lost.

A rule rejects a text when one of its measures lies above a cutoff. Cutoffs
aren't guessed: on labelled texts, all cutoffs together are tested for rejecting
at most a given share of the good ones, from loose to strict in a fixed order,
and the last ones before the first failure are used. The test is the exact
binomial tail. As nothing is tested after a failure, the steps need no correction
for their number; only the level is shared by the strata. A stratum with too few
labels to prove anything gets no cutoff and loses no text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabquant.llm.words import words_of

#: Measure name to the cutoffs that are tried, each a share between 0 and 1.
CANDIDATES: Mapping[str, Sequence[float]] = {
    "symbol_share": (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5),
    "capital_share": (0.1, 0.15, 0.2, 0.3, 0.5, 0.7, 0.9),
    "dup_line_share": (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9),
    "repeat_share": (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5),
}


def text_measures(documents: DataFrame, window: int = 5) -> DataFrame:
    """Count words, symbols, repeated lines and repeated word windows of whole texts.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored. A null or
    blank text has zero everywhere. A word counts as repeated when it lies in a
    window of ``window`` words that the text holds at least twice. Windows are
    compared by a 64-bit hash. Only texts with a repeated window pay for sorting
    their windows; everything else is linear in the text.
    """
    text = F.coalesce("text", F.lit(""))
    kept_length = lambda keep: F.length(F.regexp_replace(text, f"[^{keep}]+", ""))
    hashed = documents.select(
        "doc_id", "lang", words_of(text).alias("words"),
        kept_length("#*$%&|<>").alias("n_symbols"),
        kept_length(r"\p{Lu}").alias("n_capitals"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = hashed.select(
        "doc_id", "lang", "n_symbols", "n_capitals",
        F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("windows"))
    width = 1
    while width < window:  # two overlapping windows name the longer one that they span
        step = min(width, window - width)
        hashed = hashed.withColumn("windows", F.zip_with(
            "windows", F.slice("windows", F.lit(step + 1), F.size("windows")), lambda a, b: F.xxhash64(a, b)))
        width += step
    hashed = hashed.withColumn("windows", F.slice(
        "windows", F.lit(1), F.greatest(F.col("n_words") - (window - 1), F.lit(0))))
    # (hash, place) pairs in hash order bring equal windows side by side
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = lambda x, i: F.get("ordered", i)["h"].eqNullSafe(x["h"])
    found = ordered.withColumn("found", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: beside(x, i + 1) | ((i > 0) & beside(x, F.greatest(i - 1, F.lit(0))))),
        lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("found", lambda p, i: F.least(
            F.lit(window), F.coalesce(F.get("found", i + 1) - p, F.lit(window)))),
        F.lit(0), lambda total, step: total + step)
    counts = found.select(
        "doc_id", "lang", *[F.col(c).cast("long") for c in (
            "n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines")],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        "*", share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms.

    From the mean upwards the tail is at least about a half; it is given as 1.
    """
    odds = F.lit(p / (1 - p))
    start = F.struct((n * F.log(F.lit(1 - p))).alias("term"), (n * F.log(F.lit(1 - p))).alias("sum"))

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(acc["sum"], term), F.least(acc["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(
        F.aggregate(steps, start, step, lambda acc: F.exp(acc["sum"])))


def cutoff_steps(candidates: Mapping[str, Sequence[float]]) -> list[dict[str, float]]:
    """Cutoffs from loose to strict; each step tightens one measure, all in turn."""
    now: dict[str, float] = {}
    steps = []
    for cuts in zip_longest(*[sorted(c, reverse=True) for c in candidates.values()]):
        for measure, cut in zip(candidates, cuts):
            if cut is not None:
                now[measure] = float(cut)
                steps.append(dict(now))
    return steps


def certified_cutoffs(holdout: DataFrame, stratum: str, strata: int,
                      candidates: Mapping[str, Sequence[float]] = CANDIDATES,
                      max_false_rejection: float = 0.04, error: float = 0.05) -> DataFrame:
    """The strictest cutoffs proven harmless to good texts, per stratum.

    ``holdout`` holds good texts only, with the measures. With probability
    ``1 - error``, in every stratum at most ``max_false_rejection`` of good texts
    lie above any of the returned cutoffs. Returns ``stratum`` and one column per
    measure, null where nothing could be proven.
    """
    steps = cutoff_steps(candidates)
    above = lambda cuts: reduce(Column.__or__, [F.col(m) > c for m, c in cuts.items()])
    counted = holdout.groupBy(stratum).agg(
        F.count("*").alias("n"), *[F.count_if(above(cuts)).alias(f"k{i}") for i, cuts in enumerate(steps)])
    tried = counted.select(stratum, "n", F.posexplode(F.array(*[F.col(f"k{i}") for i in range(len(steps))])).alias("step", "k"))
    failed = binomial_tail(F.col("k"), F.col("n"), max_false_rejection) > error / max(strata, 1)
    proven = tried.groupBy(stratum).agg(
        F.coalesce(F.min(F.when(failed, F.col("step"))), F.lit(len(steps))).alias("proven")).where("proven > 0")
    return proven.select(stratum, *[
        F.get(F.array(*[F.lit(cuts.get(m)).cast("double") for cuts in steps]), F.col("proven") - 1).alias(f"max_{m}")
        for m in candidates])


def judge(measures: DataFrame, cutoffs: DataFrame, stratum: str,
          candidates: Mapping[str, Sequence[float]] = CANDIDATES) -> DataFrame:
    """Add ``broken_rules``: names of the measures above their stratum's cutoff."""
    cuts = cutoffs.withColumnRenamed(stratum, "_stratum")
    joined = measures.join(cuts, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    broken = F.array_compact(F.array(*[
        F.when(F.col(m) > F.col(f"max_{m}"), F.lit(m)) for m in candidates]))
    return joined.select(*measures.columns, broken.alias("broken_rules"))
