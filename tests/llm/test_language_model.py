"""Language model: counts against plain ones, sums to one, and learns word order."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tabquant.llm.language_model import (ClassScores, Classes, contexts_of, score_texts, token_ids, train, train_on_all,
                                         untrained)


def test_scores(spark):
    draw = random.Random(1)  # invented sentences in which each word calls for the next
    pairs = {f"w{i}": [f"w{(7 * i + k) % 60}" for k in (1, 2)] for i in range(60)}

    def sentence(n):
        words = [f"w{draw.randrange(60)}"]
        while len(words) < n:
            words.append(draw.choice(pairs[words[-1]]))
        return " ".join(words)

    rows = [(i, sentence(60), i % 4 == 0) for i in range(400)]
    rows += [(500, None, False), (501, "", True), (502, "New\tW1 é" * 50, True), (1, rows[1][1], False), (None, "W1", False)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), heads=40, shared=8).collect()
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for _, t, out in rows if not out for w in tokens(t))
    total = sum(counts.values())
    base = {(i, t): sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)) for i, t, _ in rows}
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, t, out in rows:
        row = by_id[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (out, len(tokens(t)), total)
        assert row.n_known == sum(counts[w] > 0 for w in tokens(t))
        assert row.base_score == pytest.approx(base[i, t])
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_learns_from_all_of_long_texts(spark):
    draw = random.Random(2)  # invented texts in which a word has one of two followers

    def words(n):
        at, made = draw.randrange(200), []
        for _ in range(n):
            made.append(f"w{at}")
            at = (7 * at + draw.randint(1, 2)) % 200
        return " ".join(made)

    rows = [(i, words(100_000), False) for i in range(4)] + [(i, words(200), True) for i in range(10, 30)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    assert sum(r.score for r in found) > 0.5 * sum(r.base_score for r in found)


def test_small_corpora_are_learnt_from_once_like_large_ones(spark):
    texts = [" ".join(f"w{(i * k) % 11}" for k in range(50)) for i in range(40)]  # invented texts
    ids, sizes = token_ids(texts)
    classes, share = Classes(np.zeros(0, np.int64), 8), np.full(8, 1 / 8)
    found = classes.of(ids)
    once = train(found, contexts_of(found, sizes, 8), 8, share, untrained(share), seed=0)
    made = train_on_all(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), classes, share, len(ids))
    assert all(np.allclose(made[k], once[k], atol=1e-5) for k in once)


def test_classes_sum_to_one():
    rng = np.random.default_rng(0)
    classes, before = rng.integers(0, 9, 500), rng.integers(0, 10, (500, 2))
    scores = ClassScores(train(classes, before, 9))
    total = sum(np.exp(scores.of(np.full(5, c), before[:5])) for c in range(9))
    assert np.allclose(total, 1, atol=1e-5)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
