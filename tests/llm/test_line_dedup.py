"""Recurring lines: against a plain version, with odd rows."""

import random
import re
from collections import defaultdict

from tabquant.llm.line_dedup import drop_lines, keep_bitmaps


def plain_key(line):
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def plain(rows, min_chars, min_documents):
    seen = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(plain_key(line)) >= min_chars:
                seen[plain_key(line)].add((doc_id, text))
    gone = {k for k, docs in seen.items() if len(docs) >= min_documents}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if plain_key(x) not in gone]
        out.append((str(doc_id), len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out)


def found(spark, rows, min_chars, min_documents):
    # "line" and "keep" are also names inside the operator
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, line string, keep int")
    out = drop_lines(df, keep_bitmaps(df, min_chars=min_chars, min_documents=min_documents))
    return sorted((str(r.row.doc_id), r.n_lines, r.n_dropped, r.kept) for r in out.collect())


def test_equals_plain_version(spark):
    rng = random.Random(5)
    # invented lines; some differ only in case or blanks, one only in the case of a letter outside A-Z
    lines = ["Accept All", "accept all ", "\taccept ALL\r", "É fin", "é fin", "", " ", "\x0b", " ", "a", "𝒳", "share"]
    rows = [(i, "\n".join(rng.choice(lines) if rng.random() < 0.4 else f"own {i} {j}" for j in range(rng.randrange(1, 9))))
            for i in range(60)]
    rows += [(100, None), (101, ""), (None, "share\nx"), (None, "share\nx"), (None, None), (102, "\n\n"), (102, "other\nshare"),
             (103, "\n".join("share" if i in (0, 63, 64, 700, 4000) else f"long {i}" for i in range(5000)))]
    rows += [rows[0]] * 12  # repeats of a row are one document
    for min_chars, min_documents in ((1, 10), (0, 3), (6, 2), (1, 10**6)):
        assert found(spark, rows, min_chars, min_documents) == plain(rows, min_chars, min_documents)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert drop_lines(df, keep_bitmaps(df)).count() == 0
