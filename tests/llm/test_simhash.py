"""Near copies by fingerprint: against all pairs, and with odd rows."""

import random
from collections import defaultdict

import pytest

from tabquant.llm.simhash import maybe_near, near_duplicates, near_links, simhash


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def frame(spark, values):
    return spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")


@pytest.fixture(scope="module")
def values():
    """Distinct fingerprints: far ones, pairs at 1 to 3 bits, many around one value, and almost empty ones."""
    rng = random.Random(3)
    far = [rng.getrandbits(64) for _ in range(400)]
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    near = [flip(v, 1 + i % 3) for i, v in enumerate(far[:60])]
    return sorted({*far, *near, *[flip(far[-1], 4) for _ in range(100)], 0, 1, 3, 2**63, 2**64 - 1})


def near_pairs(values, distance):
    return [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= distance]


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_only_fingerprints_that_may_be_near_are_kept(spark, values, distance):
    kept = [r.fingerprint for r in maybe_near(frame(spark, values), distance).collect()]
    assert len(kept) == len(set(kept)) < len(values) / 1.5
    assert {signed(v) for pair in near_pairs(values, distance) for v in pair} <= set(kept)


def test_links_tie_the_same_groups_as_all_pairs(spark, values):
    def groups(pairs):
        group = {signed(v): {signed(v)} for v in values}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
        return group

    links = [(r.a, r.b) for r in near_links(frame(spark, values)).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in links)
    assert groups(links) == groups([(signed(a), signed(b)) for a, b in near_pairs(values, 2)])


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (None, " \t"), (7, "one two three four"), (7, "one two three four"),
            (3, "ONE two  three four"), (None, "alone here"), (9, "another text altogether")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = defaultdict(list)
    for doc_id, text in rows:
        prints[signed(simhash(text or ""))].append(doc_id)
    smallest = {p: min((i for i in ids if i is not None), default=None) for p, ids in prints.items()}
    assert sorted(map(str, ((r.doc_id, r.fingerprint, r.component_id) for r in found))) == sorted(
        map(str, ((i, p, smallest[p]) for p, ids in prints.items() for i in ids)))
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
