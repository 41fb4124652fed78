"""Removal of repeated passages against a brute-force search."""

import random
from collections import Counter

import pytest

from tabquant.llm.repeats import remove_repeats


def _texts():
    """Invented letters with planted passages, copies and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß ") for _ in range(draw.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, long = prose(12), prose(60)
    rows = [(i, prose(draw.randint(0, 40))) for i in range(40)]
    rows += [(40 + i, prose(9) + shared + prose(draw.randint(0, 9))) for i in range(15)]
    rows += [(60 + i, long[:i * 20] + "#" + long[i * 20:]) for i in range(9)]
    rows += [(70, None), (71, ""), (72, "a" * 300), (73, "ab" * 90), (74, rows[45][1]), (None, long), (74, rows[45][1])]
    return rows


def _brute(rows, length, keep_first):
    raw = [(t or "").encode() for _, t in rows]
    order = sorted(range(len(rows)), key=lambda r: (rows[r][0] is not None, rows[r][0] or 0))
    seen, total, result = set(), Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1)), {}
    for r in order:
        gone = set()
        for i in range(len(raw[r]) - length + 1):
            string = raw[r][i:i + length]
            if (string in seen) if keep_first else total[string] > 1:
                gone.update(range(i, i + length))
            seen.add(string)
        result[r] = bytes(b for i, b in enumerate(raw[r]) if i not in gone)
    return [result[r] for r in range(len(rows))]


@pytest.mark.parametrize("keep_first", [True, False])
def test_equals_brute_force(spark, keep_first):
    rows = _texts()[:-1] if keep_first else _texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    found = remove_repeats(df, 40, 20, keep_first, whole_characters=False).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    expected = sorted(((i, k) for (i, _), k in zip(rows, _brute(rows, 40, keep_first))), key=key)
    assert sorted(((r.row.doc_id, bytes(r.kept)) for r in found), key=key) == expected
    assert all(r.n_bytes - r.n_removed == len(r.kept) and (r.n_spans > 0) == (r.n_removed > 0) for r in found)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
