"""Readers and writers on small files written by the tests, odd rows included."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tabquant.operators import frames
from tabquant.sources import sinks, text
from tabquant.sources.keyed import append_new_keys, create_table_if_absent, keep_first


def _write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(content)
    return path


def test_scan_text_keeps_every_line(spark, scratch):
    path = _write(f"{scratch}/text", "a.txt", "admit,gre\n1,380\n\n0,660\n")
    assert [r["value"] for r in text.scan_text(spark, path).collect()] == ["admit,gre", "1,380", "", "0,660"]


def test_csv_with_header_stays_text(spark, scratch):
    path = _write(f"{scratch}/csv_strings", "p.csv", "id,age,sex\n1,22,male\n2,,female \n3,NA,MALE\n")
    df = text.scan_csv_strings(spark, path)
    assert all(isinstance(f.dataType, StringType) for f in df.schema.fields)
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        ("1", "22", "male"), ("2", None, "female "), ("3", "NA", "MALE")]


def test_csv_inferred_reads_na_as_null(spark, scratch):
    path = _write(f"{scratch}/csv_inferred", "g.csv", "year,a,b\n1950,1.5,NA\n1951,2.5,3\n")
    df = text.scan_csv_inferred(spark, path)
    assert df.schema["year"].dataType == IntegerType()
    assert [tuple(r) for r in df.orderBy("year").collect()] == [(1950, 1.5, None), (1951, 2.5, 3)]


def test_headerless_csv_is_positional(spark, scratch):
    path = _write(f"{scratch}/csv_headerless", "l.csv", "1,x,NA,4\n2,y,7,\n")
    df = text.scan_csv_headerless(spark, path)
    assert df.columns == ["V1", "V2", "V3", "V4"]
    kept = frames.select_positions(df, [3, 2, 2])
    assert kept.columns == ["V3", "V2", "V2_1"]
    assert sorted((tuple(r) for r in kept.collect()), key=lambda r: r[1]) == [
        (None, "x", "x"), (7, "y", "y")]


def test_quoted_csv_keeps_commas_inside_quotes(spark, scratch):
    path = _write(f"{scratch}/csv_quoted", "q.csv", '1,"a,b",2\n3,"say ""hi""",4\n')
    schema = StructType([StructField("x", IntegerType()), StructField("s", StringType()),
                         StructField("y", IntegerType())])
    rows = sorted(tuple(r) for r in text.scan_csv_quoted(spark, path, schema).collect())
    assert rows == [(1, "a,b", 2), (3, 'say "hi"', 4)]


def test_documents_leave_out_nulls_and_keep_empty_text(spark, scratch):
    df = spark.createDataFrame([(1, "", None, 2.5), (2, 'q"uote', 7, None)],
                               "record_id bigint, name string, n int, x double")
    docs = sinks.write_documents(df, f"{scratch}/docs", "record_id")
    got = {r["record_id"]: json.loads(r["document"]) for r in docs.collect()}
    assert got == {1: {"record_id": 1, "name": "", "x": 2.5},
                   2: {"record_id": 2, "name": 'q"uote', "n": 7}}
    lines = spark.read.text(f"{scratch}/docs").count()
    assert lines == 2


def test_documents_take_less_room_than_their_text(spark, scratch):
    rows = spark.range(20_000).selectExpr("id AS record_id", "'Loan originated' AS action_taken_name", "id % 7 AS agency_code")
    docs = sinks.write_documents(rows, f"{scratch}/many_docs", "record_id")
    size = sum(f.stat().st_size for f in Path(f"{scratch}/many_docs").glob("part-*"))
    text = docs.selectExpr("sum(length(document) + 1) AS n", "count(DISTINCT record_id) AS ids").first()
    assert text.ids == 20_000 and size < text.n / 4


def test_query_views_names_frames(spark):
    a = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k int, v double")
    b = spark.createDataFrame([(2, "two")], "k int, name string")
    out = sinks.query_views(spark, "SELECT {a}.k, v, name FROM {a} JOIN {b} ON {a}.k = {b}.k", a=a, b=b)
    assert [tuple(r) for r in out.collect()] == [(2, 20.0, "two")]


def test_parquet_round_trip_replaces(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    sinks.replace_parquet(df, f"{scratch}/round_trip")
    again = sinks.replace_parquet(df.union(df), f"{scratch}/round_trip")
    assert again.count() == 2 and again.schema == df.schema


def test_keep_first_with_a_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(5000, 0, -1)] + [("cold", 3, "c3"), ("cold", 2, "c2")]
    df = spark.createDataFrame(rows, "k string, seq int, v string").repartition(8)
    got = {r["k"]: (r["seq"], r["v"]) for r in keep_first(df, ["k"], ["seq"]).collect()}
    assert got == {"hot": (1, "v1"), "cold": (2, "c2")}


def test_append_by_position_never_replaces(spark, scratch):
    schema = StructType([StructField("k", StringType()), StructField("v", IntegerType())])
    create_table_if_absent(spark, "positional_keyed", schema, f"{scratch}/positional_keyed")
    first = spark.createDataFrame([("a", 1, 0), ("a", 9, 1), ("b", 2, 0)], "key string, val int, o int")
    append_new_keys(spark, first.select(F.col("key").alias("k"), F.col("val").alias("v"), "o"),
                    "positional_keyed", ["k"], ["o"])
    later = spark.createDataFrame([("a", 5, 0), ("c", 3, 0)], "k string, v int, o int")
    append_new_keys(spark, later, "positional_keyed", ["k"], ["o"])
    got = sorted(tuple(r) for r in spark.table("positional_keyed").collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_admission_points_from_text_lines(spark, scratch):
    from tabquant.plans.admissions import points_from_lines
    path = _write(f"{scratch}/adm_text", "part-0.csv",
                  "applicant_id,admit,gre,gpa,rank\n1,1, 380 ,3.61,3\n2,0,,3.0,2\n"
                  "applicant_id,admit,gre,gpa,rank\n3,0,660,NA,1\n4,1,800,4.0,1\n")
    got = sorted(tuple(r) for r in points_from_lines(text.scan_text(spark, path)).collect())
    assert got == [(1, 1.0, 380.0, 3.61, 3.0), (4, 1.0, 800.0, 4.0, 1.0)]


def test_loan_summaries_from_headerless_file(spark, scratch):
    from tabquant.plans.loans import loan_summaries_from_file
    width = 47
    def line(v3, v4, v8, v19, v44):
        cells = ["x"] * width
        cells[2], cells[3], cells[7], cells[18], cells[43] = v3, v4, v8, v19, v44
        return ",".join(cells)
    rows = [line("100", "10.0", "50000", "FHA", "Hispanic"), line("300", "NA", "60000", "FHA", "Hispanic"),
            line("NA", "30.0", "70000", "VA", "Hispanic"), line("50", "20.0", "80000", '""', "Other")]
    path = _write(f"{scratch}/loan_csv", "part-0.csv", "\n".join(rows) + "\n")
    got = {(r["summary"], r["group_key"], r["measure"]): (r["mean_value"], r["n"])
           for r in loan_summaries_from_file(spark, path).collect()}
    assert got == {
        ("population_by_loan_type", "FHA", "V3"): (200.0, 2),
        ("income_by_ethnicity", "Hispanic", "V4"): (20.0, 2),
        ("income_by_ethnicity", "Hispanic", "V8"): (60000.0, 2),
        ("income_by_ethnicity", "Other", "V4"): (20.0, 1),
        ("income_by_ethnicity", "Other", "V8"): (80000.0, 1),
    }


def test_replace_refuses_other_data(spark, scratch):
    import pytest
    other = spark.createDataFrame([(1,)], "something_else int")
    other.write.parquet(f"{scratch}/not_ours")
    with pytest.raises(ValueError):
        sinks.replace_parquet(spark.createDataFrame([(1, "a")], "k int, v string"), f"{scratch}/not_ours")
    assert spark.read.parquet(f"{scratch}/not_ours").count() == 1


def test_cluster_settings_scale_with_input():
    from tabquant.session import cluster_settings
    big = cluster_settings(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 65_536
    mid = cluster_settings(2**40, 800)
    assert int(mid["spark.sql.shuffle.partitions"]) == 2400
    small = cluster_settings(10 * 2**20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_load_delimited_by_position_with_missing_last_column(spark, scratch):
    from decimal import Decimal
    from pyspark.sql.types import DateType, DecimalType
    from tabquant.sources.keyed import load_delimited
    schema = StructType([StructField("dt", DateType()), StructField("open", DecimalType(10, 5)),
                         StructField("close", DecimalType(10, 5)),
                         StructField("pct_change", DecimalType(18, 5))])
    create_table_if_absent(spark, "ticker_table", schema, f"{scratch}/ticker_table")
    path = _write(f"{scratch}/ticker_file", "t.csv",
                  "Date,Open,Close\n2019-01-02,1.5,2\n2019-01-03,2,2.5\n2019-01-02,9,9\n")
    load_delimited(spark, path, "ticker_table", keys=["dt"])
    load_delimited(spark, path, "ticker_table", keys=["dt"])
    got = sorted(tuple(r) for r in spark.table("ticker_table").collect())
    import datetime as dt
    assert got == [(dt.date(2019, 1, 2), Decimal("1.50000"), Decimal("2.00000"), None),
                   (dt.date(2019, 1, 3), Decimal("2.00000"), Decimal("2.50000"), None)]


def test_documents_replace_only_documents(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "record_id bigint, name string")
    sinks.write_documents(df, f"{scratch}/own_docs", "record_id")
    assert sinks.write_documents(df.union(df), f"{scratch}/own_docs", "record_id").count() == 2
    df.write.parquet(f"{scratch}/foreign_parquet")
    df.select("name").write.text(f"{scratch}/foreign_text")
    for folder in ("foreign_parquet", "foreign_text"):
        with pytest.raises(ValueError):
            sinks.write_documents(df, f"{scratch}/{folder}", "record_id")
    assert spark.read.parquet(f"{scratch}/foreign_parquet").count() == 1
