"""Whitening: against NumPy on the same grid, with odd vectors."""

import numpy as np
import pytest

from tabquant.llm import whitening


def plain(rows, components):
    """key -> (exact deviation, whitened up to sign, explained) by exact sums and a direct eigenproblem."""
    x = np.array([[int(np.floor(float(c) * 1024)) + 100_000 for c in v] for _, v in rows], dtype=object)
    n, s = len(x), x.sum(axis=0)
    deviation = ((n * x - s) ** 2).sum(axis=1)
    centred = np.array(n * x - s, dtype=float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    return deviation, centred @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


@pytest.mark.parametrize("block_values", [1 << 17, 60])
def test_equals_numpy(spark, monkeypatch, block_values):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(3)
    good = [(i, [float(v) for v in np.float32(rng.normal(size=6) * [5, 3, 2, 1, .5, .2] + 40)]) for i in range(300)]
    good += good[:3]  # repeats count
    odd = [(900, None), (901, [1.0] * 5 + [None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0] * 4)]
    df = spark.createDataFrame([(*r, 7, "x") for r in good + odd], "vec_id long, embedding array<float>, block int, key string")
    found = whitening.whiten(df.repartition(5), components=4).collect()
    deviation, white, explained = plain(good, 4)
    assert len(found) == 4 * len(good) and {r.n for r in found} == {len(good)}
    assert {r.identity_error for r in found} <= {found[0].identity_error} and found[0].identity_error < 1e-9
    index = {key: i for i, (key, _) in enumerate(good[:300])}
    for c in range(4):
        mine = [r for r in found if r.component == c + 1]
        sign = np.sign(mine[0].whitened * white[index[mine[0].vec_id], c])
        for r in mine:
            i = index[r.vec_id]
            assert int(r.deviation) == deviation[i]
            assert r.whitened == pytest.approx(sign * white[i, c], abs=1e-8)
            assert r.explained == pytest.approx(explained[c], rel=1e-9)


def test_tables_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert len(same) == 4 and {(r.whitened, r.explained, int(r.deviation)) for r in same} == {(None, 0.0, 0)}
