"""Loan and GDP jobs against the SQL stating their results, plus hand-worked cases."""

from __future__ import annotations

import json

import pytest

from tabquant.operators import frames, series
from tabquant.plans import loans

LOAN_JOBS = ["select_loan_positions", "mean_population_by_loan_type", "means_by_ethnicity",
             "loan_column_moments", "loan_zscores", "loan_summaries", "loan_denial_rates"]
GDP_JOBS = ["gdp_moments", "gdp_zscores", "gdp_time_index", "gdp_series_long",
            "gdp_series_scaled", "gdp_series_report"]


def test_complete_rows_only(spark):
    df = spark.createDataFrame([("k", 1.0, 10.0), ("k", 3.0, None), ("", 5.0, 5.0), (None, 1.0, 1.0)],
                               "key string, a double, b double")
    got = frames.complete_group_means(df, "key", ["a", "b"]).collect()
    assert [(r["key"], r["mean_a"], r["mean_b"], r["n"]) for r in got] == [("k", 1.0, 10.0, 1)]


def test_zscore_skips_nulls_and_constant_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, None, 5.0)],
                               "id int, a double, b double")
    got = {r["id"]: (r["z_a"], r["z_b"]) for r in frames.zscore_columns(df, ["a", "b"], ["id"]).collect()}
    assert got == {1: (-1.0, None), 2: (0.0, None), 3: (1.0, None), 4: (None, None)}


def test_long_standardise_and_time_index(spark):
    wide = spark.createDataFrame([(2001, 1.0, 5.0), (1999, 3.0, 5.0), (2000, 2.0, None)],
                                 "year int, a double, b double")
    timed = series.time_index(wide, "year", 1950).collect()
    assert sorted((r["year"], r["time"]) for r in timed) == [(1999, 1950.0), (2000, 1951.0), (2001, 1952.0)]
    z = series.standardise_long(series.to_long(wide, ["year"], ["a", "b"])).collect()
    got = {(r["year"], r["series"]): r["z"] for r in z}
    assert got[(1999, "a")] == 1.0 and got[(2001, "a")] == -1.0 and got[(1999, "b")] is None


def test_select_positions_suffixes_repeats(spark):
    df = spark.createDataFrame([(1, 2, 3)], "p int, q int, r int")
    out = frames.select_positions(df, [3, 2, 2, 2])
    assert out.columns == ["V3", "V2", "V2_1", "V2_2"] and tuple(out.first()) == (3, 2, 2, 2)


def test_loan_documents_round_trip(spark, sf001, scratch):
    docs = loans.loan_document_import(spark, sf001, target=f"{scratch}/loan_docs")
    records = spark.read.parquet(f"{sf001}/loan_records.parquet")
    assert docs.count() == records.count()
    by_id = {}
    for r in docs.limit(200).collect():
        by_id.setdefault(r["record_id"], json.loads(r["document"]))
    sample = records.where(records.record_id.isin(list(by_id))).collect()
    for row in sample:
        expected = {k: v for k, v in row.asDict().items() if v is not None}
        assert by_id[row["record_id"]] == expected


def test_propagate_nulls_blanks_incomplete_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 6.0), (3, None, 7.0)], "id int, a double, b double")
    got = {r["id"]: (r["z_a"], r["z_b"]) for r in
           frames.zscore_columns(df, ["a", "b"], ["id"], propagate_nulls=True).collect()}
    assert got == {1: (None, -1.0), 2: (None, 0.0), 3: (None, 1.0)}
    long = series.to_long(df, ["id"], ["a", "b"])
    z = {(r["id"], r["series"]): r["z"] for r in series.standardise_long(long, propagate_nulls=True).collect()}
    assert z[(1, "a")] is None and z[(3, "b")] == 1.0


@pytest.mark.parametrize("run_bits", [0, 4, 16])
def test_positions_equal_row_number(spark, run_bits):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rng = random.Random(run_bits)
    rows = [(rng.choice("abc"), rng.choice([None] + list(range(40)))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, k int")
    def key(r):
        return (r[0], r[1] is not None, r[1] or 0, r[2])
    got = sorted((tuple(r) for r in series.positions(df, "k", ["g"], run_bits=run_bits)
                  .select("g", "k", "position").collect()), key=key)
    want = sorted((tuple(r) for r in df.withColumn(
        "position", F.row_number().over(Window.partitionBy("g").orderBy("k"))).collect()), key=key)
    assert got == want
    whole = sorted(r["position"] for r in series.positions(df, "k", run_bits=run_bits).collect())
    assert whole == list(range(1, 501))


def test_denial_ratios_average_to_one_within_a_loan_type(spark, sf001):
    sums = {}
    for r in loans.loan_denial_rates(spark, sf001).where("rate_ratio IS NOT NULL").collect():
        weighted, n = sums.get(r.loan_type, (0.0, 0))
        sums[r.loan_type] = weighted + r.rate_ratio * r.n_decided, n + r.n_decided
    assert sums and all(weighted / n == pytest.approx(1) for weighted, n in sums.values())


def test_denial_rates_count_copies_once_and_merge_spellings(spark, scratch):
    denied, made = "Application denied by financial institution", " LOAN originated"
    rows = [(1, denied, "FHA", "a"), (1, denied, "FHA", "a"), (2, made, "fha ", "A"), (3, made, "FHA", "b"),
            (4, "Withdrawn", "FHA", "b"), (5, denied, "FHA", None), (6, denied, " ", "a"), (7, made, "VA", "a")]
    spark.createDataFrame(rows, "record_id long, action_taken_name string, loan_type_name string, "
                          "applicant_ethnicity_name string").write.parquet(f"{scratch}/denials/loan_records.parquet")
    got = {tuple(r)[:4]: (r.denial_rate, r.rate_ratio) for r in loans.loan_denial_rates(spark, f"{scratch}/denials").collect()}
    assert got == {("fha", "a", 2, 1): (0.5, pytest.approx(1.5)), ("fha", "b", 1, 0): (0, 0), ("va", "a", 1, 0): (0, None)}
