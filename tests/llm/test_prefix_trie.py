"""The trie of conversations: against one built node by node, with odd turns."""

import hashlib
import random
import re

import pytest

from tabquant.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain(rows, ids):
    """All nodes by walking every prefix of every conversation."""
    paths = {c: [] for c in ids} | {r[0]: [] for r in rows if r[0] is not None}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None),
                                      key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        paths[c].append((role or "", text or ""))
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        under = [m for m in members if m[:len(node)] == node]
        children = {m[:len(node) + 1] for m in under if len(m) > len(node)}
        leaves = sum(not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in under) for m in under)
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in under if m)
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, ids, block):
    turns = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    return sorted((tuple(r) for r in prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), block)
                   .collect()), key=str)


@pytest.mark.parametrize("block", [1, 3])
def test_equals_plain_version(spark, block):
    rng = random.Random(block)
    # invented chat turns; few different ones, so that conversations share openings
    rows = [(c, t if t else None, "user" if t % 2 == 0 else "assistant", f"turn {rng.randrange(1 + t % 3)} of\tmany")
            for c in range(40) for t in range(rng.randrange(9))]
    rows += [(c, t, "user", f"the same {t}") for c in range(100, 112) for t in range(7)]  # copies
    rows += [(120, t, "user", f"long {t}") for t in range(30)] + [(121, t, "user", f"long {t}") for t in range(20)]
    rows += [(130, 1, None, None), (131, 1, "", ""), (None, 1, "user", "lost"), (132, 2, "b", "x"), (132, 2, "a", "y"),
             (133, 5, "user", "twice"), (133, 5, "user", "twice")]
    ids = [*range(45), 500]
    assert found(spark, rows, ids, block) == plain(rows, ids)


def test_small_tables(spark):
    assert found(spark, [], [], 4) == []
    assert found(spark, [], [8, 9, 10], 4) == plain([], [8, 9, 10])
