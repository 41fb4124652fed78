"""Benchmark items in documents: exact distance and planted near copies."""

import random

from tabquant.llm.decontaminate import benchmark_matches, edit_distance_within


def _plain(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_equals_plain_table():
    draw = random.Random(3)
    for _ in range(400):
        item = bytes(draw.choices(b"abc", k=draw.randint(1, 12)))
        text = bytes(draw.choices(b"abc", k=draw.randint(0, 25)))
        assert edit_distance_within(item, text) == _plain(item, text)


def test_finds_planted_items_and_nothing_else(spark):
    draw = random.Random(4)  # invented words
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(400)]
    prose = lambda n: draw.choices(vocabulary, k=n)
    items = [(i, prose(n)) for i, n in enumerate([5, 12, 15, 20, 33, 60, 60, 90])]
    documents, planted = [(900, None), (901, ""), (902, " ".join(prose(20_000)))], set()
    for k in range(80):
        i, words = items[k % len(items)]
        words = list(words)
        for _ in range(len(words) // 12 if k >= 8 else 0):
            at = draw.randrange(len(words))
            words[at:at + 1] = draw.choice([[], prose(1), [words[at].upper() + "x"]])
        documents.append((k, " ".join(prose(draw.randint(0, 50))) + " \n" + " ".join(words) + "\t" + " ".join(prose(k % 7))))
        planted.add((k, i))
    documents += [(100 + k, " ".join(prose(80))) for k in range(50)]
    benchmark = [(i, " ".join(w)) for i, w in items] + [(50, None), (51, " "), (0, " ".join(items[0][1]))]
    found = benchmark_matches(spark.createDataFrame(documents, "doc_id long, text string"),
                              spark.createDataFrame(benchmark, "item_id long, text string"), block=5)
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs <= planted
    assert len(pairs) >= 0.95 * len(planted)
    assert {p for p in planted if p[0] < 8} <= pairs


def test_finds_items_at_every_allowed_rate_of_edits(spark):
    draw = random.Random(5)  # invented words, with misspellings made up for the test
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))

    def edited(text, rate):
        for _ in range(int(rate * len(text))):
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice(["", draw.choice(letters), text[at] + draw.choice(letters)]) + text[at + 1:]
        return text

    def evenly_edited(text, distance):
        return "".join("#" if at % distance == distance - 1 else c for at, c in enumerate(text))

    items = [(n, prose(n)) for n in range(15, 61)]
    cases = [(rate, i, f"{prose(30)} {edited(text, rate)} {prose(30)}")
             for rate in (0.02, 0.05, 0.1, 0.15, 0.19) for i, text in items for _ in range(4)]
    cases += [(distance, i, f"{prose(30)} {evenly_edited(text, distance)} {prose(30)}")
              for distance in (6, 7, 8, 10, 12) for i, text in items]
    documents = [(k, text) for k, (_, _, text) in enumerate(cases)] + [(-k, prose(200)) for k in range(1, 200)]
    found = benchmark_matches(spark.createDataFrame(documents, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs <= {(k, i) for k, (_, i, _) in enumerate(cases)}
    for rate in {rate for rate, _, _ in cases}:
        planted = {(k, i) for k, (r, i, _) in enumerate(cases) if r == rate}
        assert len(planted & pairs) >= 0.98 * len(planted), rate


def test_finds_short_items(spark):
    draw = random.Random(7)  # invented words
    text = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    items = [(n, text(n)) for n in range(1, 64)]
    documents = [(n, f"{text(40)} {t} {text(9)}") for n, t in items]
    documents += [(100 + n, f"{text(40)} {t[:n // 2]}#{t[n // 2 + 1:]} {text(9)}") for n, t in items if n >= 5]
    found = {tuple(r)[:2] for r in benchmark_matches(spark.createDataFrame(documents, "doc_id long, text string"),
                                                     spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {(n, n) for n, _ in items} <= found
    changed = {(100 + n, n) for n, _ in items if n >= 5}
    assert len(changed & found) >= 0.95 * len(changed)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b c")], none.schema)
    assert benchmark_matches(none, some).count() == benchmark_matches(some, none).count() == 0
