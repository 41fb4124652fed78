"""Raw quote line jobs against the SQL stating their results, plus file scans and hand-worked cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabquant.plans import quote_files as jobs
from tabquant.sources import quote_files as qf

SQL_CHECKED = ["parse_quote_lines", "quote_line_rejects", "drop_header_lines",
               "drop_header_by_first_field", "split_quote_fields", "quote_table_append",
               "largest_move_by_symbol", "stock_comparison", "quote_load_report"]


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def _lines(spark, values, file_name="abcd1.us.txt"):
    rows = [(file_name, i, v) for i, v in enumerate(values, start=1)]
    return spark.createDataFrame(rows, qf.LINE_SCHEMA)


def test_every_line_has_exactly_one_kind(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/quote_lines.parquet")
    kinds = qf.classify_lines(lines).groupBy("kind").count().collect()
    assert sum(r["count"] for r in kinds) == lines.count()
    assert {r["kind"] for r in kinds} <= {"blank", "header", "parsed", "rejected"}


def test_dirty_lines_classified(spark):
    values = [
        "Date,Open,High,Low,Close,Volume,OpenInt\r",
        "2019-05-01, 2.2422, 2.2658,2.223,2.2569,\"866\",0\r",
        "2019-05-02,2.2422,2.2658,2.223,2.2569,\"1,866\",0",
        "2019/05/03,2.2,2.3,2.1,2.2,10,0",
        "2019-05-04,2.2,2.3,2.1,n/a,10,0",
        "2019-05-05,2.2,2.3,2.1,2.2,10",
        "   ",
        "DATE,OPEN,HIGH,LOW,CLOSE,VOLUME,OPENINT",
        "2019-02-30,2.2,2.3,2.1,2.2,10,0",
        "2019-05-06,2.123456,2.3,2.1,2.2,10,0",
    ]
    got = {r["line_no"]: (r["kind"], r["reason"]) for r in qf.classify_lines(_lines(spark, values)).collect()}
    assert got == {
        1: ("header", None), 2: ("parsed", None), 3: ("rejected", "bad_number"),
        4: ("rejected", "bad_date"), 5: ("rejected", "bad_number"),
        6: ("rejected", "field_count"), 7: ("blank", None), 8: ("header", None),
        9: ("rejected", "bad_date"), 10: ("rejected", "bad_number"),
    }
    parsed = qf.parsed_quotes(qf.classify_lines(_lines(spark, values))).collect()[0]
    assert parsed["symbol"] == "ABCD1" and parsed["volume"] == 866 and str(parsed["open"]) == "2.24220"


def test_unmatched_quote_opens_a_quoted_stretch(spark):
    got = _lines(spark, ['a,"b,c']).select(qf.quote_aware_fields(F.col("value")).alias("f")).first()
    assert got["f"] == ["a", "b,c"]


def test_header_filters(spark):
    values = ["Date,Open", "1,2", "Date,Open", "DATE,OPEN", "Date,x"]
    lines = _lines(spark, values)
    exact = [r["line_no"] for r in qf.drop_header_lines(lines).orderBy("line_no").collect()]
    blind = [r["line_no"] for r in qf.drop_header_lines(lines, ignore_case=True).orderBy("line_no").collect()]
    by_field = [r["line_no"] for r in qf.drop_header_by_first_field(lines).orderBy("line_no").collect()]
    assert exact == [2, 4, 5] and blind == [2, 5] and by_field == [2, 4]


def test_plain_split_matches_string_split(spark):
    values = ["", "a,b,,", ",,", "a,,b", "x\r"]
    got = {r["line_no"]: r["fields"] for r in qf.split_plain_fields(_lines(spark, values)).collect()}
    assert got == {1: [""], 2: ["a", "b"], 3: [], 4: ["a", "", "b"], 5: ["x"]}


def test_scan_quote_files_round_trip(spark, scratch):
    folder = os.path.join(scratch, "quote_files")
    os.makedirs(folder, exist_ok=True)
    content = {"abcd1.us.txt": "Date,Open\r\n2019-01-02,1\r\n\r\n2019-01-03,2\r\n",
               "wxyz2.us.txt": "2019-01-02,1\n2019-01-03,2"}
    for name, text in content.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    got = sorted(tuple(r) for r in qf.scan_quote_files(spark, folder).collect())
    want = sorted((name, i, v) for name, text in content.items()
                  for i, v in enumerate(text.removesuffix("\n").split("\n"), start=1))
    assert got == want


def test_quote_table_append_twice_adds_nothing(spark, sf0001, scratch):
    location = os.path.join(scratch, "quote_table_twice")
    first = jobs.quote_table_append(spark, sf0001, table="qt_twice", location=location).count()
    second = jobs.quote_table_append(spark, sf0001, table="qt_twice", location=location).count()
    assert first == second > 0


def test_scan_names_files_by_their_folder(spark, scratch):
    lines = _lines(spark, ["Date,Open", "2019-01-02,1\r", ""], file_name="wxyz2.us.txt")
    folder = os.path.join(scratch, "quote_folders")
    lines.coalesce(1).select("file_name", "value").write.partitionBy("file_name").text(folder)
    got = sorted(tuple(r) for r in qf.scan_quote_files(spark, folder).collect())
    assert got == [("wxyz2.us.txt", 1, "Date,Open"), ("wxyz2.us.txt", 2, "2019-01-02,1\r"),
                   ("wxyz2.us.txt", 3, "")]


def test_load_report_accounts_for_every_line(spark, scratch):
    header, quote = "Date,Open,High,Low,Close,Volume,OpenInt", "2019-05-0{},1,2,1,{},10,0"
    files = {"ab1.us.txt": [header, quote.format(1, 1), quote.format(1, 2), "", "x", quote.format(2, 1)],
             "ab1.de.txt": [quote.format(1, 9), quote.format(1, 8), header, quote.format(3, 1)],  # no header: a quote is lost
             "cd2.us.txt": [quote.format(1, 1)]}
    tables, output = f"{scratch}/load_report_tables", f"{scratch}/load_report"
    spark.createDataFrame([(f, i, v) for f, lines in files.items() for i, v in enumerate(lines, 1)],
                          qf.LINE_SCHEMA).write.parquet(f"{tables}/quote_lines.parquet")
    counts = ["n_lines", "n_ignored", "n_rejected", "n_duplicates", "n_loaded"]
    load = lambda: {r.file_name: tuple(r[c] for c in counts)
                    for r in jobs.quote_load_report(spark, tables, table="load_report", output=output).collect()}
    assert load() == {"ab1.us.txt": (6, 2, 1, 2, 1), "ab1.de.txt": (4, 2, 0, 0, 2), "cd2.us.txt": (1, 1, 0, 0, 0)}
    stored = sorted((str(r.dt), int(r.close), r.pct_change) for r in spark.table("load_report").collect())
    assert stored == [("2019-05-01", 8, None), ("2019-05-02", 1, None), ("2019-05-03", 1, None)]
    again = load()
    assert all(r[4] == 0 and sum(r[1:]) == r[0] for r in again.values()) and spark.table("load_report").count() == 3
    assert [r.reason for r in spark.read.parquet(f"{output}/quarantine").collect()] == ["field_count"]


def test_split_files_are_numbered_as_whole_ones(spark, tmp_path):
    files = {"long.us.txt": [f"line {i}" + "x" * (i % 90) + ("\r" if i % 3 else "") for i in range(400)],
             "ends.us.txt": ["", "a", "", "b", ""], "one.us.txt": ["é" * 300]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes(("\n".join(lines) + ("\n" if name != "one.us.txt" else "")).encode())
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(k) for k in keys]
    try:
        for k, v in zip(keys, ["700", "1"]):
            spark.conf.set(k, v)
        lines = qf.scan_quote_files(spark, str(tmp_path))
        assert lines.select(F.spark_partition_id()).distinct().count() > 1 or lines.rdd.getNumPartitions() > 1
        found = {}
        for r in lines.orderBy("file_name", "line_no").collect():
            found.setdefault(r.file_name, []).append((r.line_no, r.value))
    finally:
        for k, v in zip(keys, before):
            spark.conf.set(k, v)
    assert found == {name: list(enumerate(lines, 1)) for name, lines in files.items()}
