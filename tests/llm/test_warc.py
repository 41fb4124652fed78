"""Archives: exact round trip, repeated payloads and the order of captures."""

import hashlib
import random

import pyarrow as pa

from tabquant.llm.warc import archive_pages, capture_history, merge_runs, read_captures, sorted_runs, url_key, write_archives


def test_round_trip(spark):
    big = "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(1, "http://b.example.com/x y", big), (2, None, None), (3, "http://a.example.com/?q", "small"),
            (4, "http://a.example.com/?q", "small"), (5, "https://b.example.com/x\r\ny", big), (0, "no scheme", big + "."),
            (9, "http://b.example.com/x y", big), (10, "", "\n"), (11, "x://", "\r\n\r\n")]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    by_id = {r.page_id: r for r in found}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), by_id[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        later = page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 1) if later else ("response", None))


def test_histories_over_many_archives(spark, scratch):
    draw = random.Random(6)
    time = lambda: f"20{draw.randint(10, 24)}-0{draw.randint(1, 9)}-01T00:00:00Z"
    rows = [(i, f"http://{draw.choice('abc')}.example.com/", "x" * draw.choice([1, 150, 5000]), draw.choice([None, time()]), "y")
            for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at string, size string")
    write_archives(pages, f"{scratch}/archives", archive_sizes=((200, 40), (1 << 20, 3)))
    captures = read_captures(spark, f"{scratch}/archives").cache()
    assert captures.select("archive").distinct().count() > 30
    for lines in (10, 1_000):
        found = capture_history(captures, lines).collect()
        order = [(r.url_key, r.captured_at) for r in found]
        assert order == sorted((url_key(u), t or "1970-01-01T00:00:00Z") for _, u, _, t, _ in rows)
        assert sorted(r.page_id for r in found) == list(range(300))


def test_runs_end_where_the_order_breaks():
    names = ["url_key", "captured_at", "archive", "position"]
    rows = [("a", "1", "x", 5), ("a", "2", "x", 1), ("a", "2", "x", 3), ("b", "1", "x", 2), ("a", "9", "x", 9), ("c", "1", "y", 1)]
    runs = [list(r) for r in sorted_runs(pa.table(dict(zip(names, zip(*rows)))))]
    assert runs == [rows[:4], rows[4:5], rows[5:]]


def test_empty_table(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_merge_equals_sort():
    draw = random.Random(2)
    for k in range(9):
        runs = [sorted((str(draw.randint(0, 9)), "t", 0, 0, "", "", None, f"{r}", i) for i in range(draw.randint(0, 9)))
                for r in range(k)]
        assert list(merge_runs(runs)) == sorted(line for run in runs for line in run)


def test_url_key():
    assert url_key("http://News.Example.com/a?b") == "com,example,news)/a?b"
