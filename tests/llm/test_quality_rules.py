"""Quality rules: measures against plain counting, and cutoffs that keep their promise."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabquant.llm.quality_rules import CANDIDATES, binomial_tail, certified_cutoffs, judge, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t ", "one", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n\n\nx \n y", "# é 𝒳 $<> b\r\nÀ",
         "a b c d e f a b c d e g b c d e f", "the same line\nthe same line\n" * 40, "1 2 3 4 5 6 " * 300]


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_equal_plain_counts(spark, sf0001):
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    real = spark.read.parquet(f"{sf0001}/documents.parquet").select(F.col("doc_id") + 1000, "text", "lang")
    documents = odd.union(real)
    texts = {r.doc_id: r.text for r in documents.collect()}
    found = text_measures(documents).collect()
    assert len(found) == len(texts)
    for r in found:
        made = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert made == counted(texts[r.doc_id]), r.doc_id


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 20, 400) for k in range(0, max(n // 20, 1))]
    found = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", binomial_tail(F.col("k"), F.col("n"), 0.1).alias("p")).collect()
    for r in found:
        exact = sum(math.comb(r.n, i) * 0.1 ** i * 0.9 ** (r.n - i) for i in range(r.k + 1))
        assert r.p == pytest.approx(exact, rel=1e-9)


def test_cutoffs_spare_good_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(lang, *map(float, rng.beta(1, 30, len(CANDIDATES)))) for lang in ("aa", None) for _ in range(3000)]
    rows += [("few", 0.0, 0.0, 0.0, 0.0)] * 5
    measures = spark.createDataFrame(rows, "lang string, " + ", ".join(f"{m} double" for m in CANDIDATES))
    cutoffs = certified_cutoffs(measures, "lang", 3)
    assert "few" not in [r.lang for r in cutoffs.collect()]  # five texts prove nothing
    share = judge(measures, cutoffs, "lang").groupBy("lang").agg(F.avg((F.size("broken_rules") > 0).cast("int")).alias("s"))
    shares = {r.lang: r.s for r in share.collect()}
    assert set(shares) == {"aa", None, "few"} and max(shares.values()) <= 0.04
    worst = spark.createDataFrame([("aa", 1.0, 0.0, 0.0, 0.0), ("few", 1.0, 1.0, 1.0, 1.0)], measures.schema)
    assert {r.lang: len(r.broken_rules) for r in judge(worst, cutoffs, "lang").collect()} == {"aa": 1, "few": 0}
    assert judge(measures.limit(0), cutoffs, "lang").count() == 0


def test_few_good_texts_prove_cutoffs(spark):
    rows = [(lang, 0.0, 0.0, 0.0, 0.0) for lang, n in (("enough", 120), ("few", 90)) for _ in range(n)]
    measures = spark.createDataFrame(rows, "lang string, " + ", ".join(f"{m} double" for m in CANDIDATES))
    cutoffs = {r.lang: r.max_symbol_share for r in certified_cutoffs(measures, "lang", 4).collect()}
    assert cutoffs == {"enough": min(CANDIDATES["symbol_share"])}
