"""Tables in part files, resumed streams and keyed tables that a new session finds again."""

import os

import pytest
from pyspark.sql import functions as F

from tabquant.operators.metrics import area_under_roc, binned_area_under_roc, threshold_table
from tabquant.plans import quotes, streams
from tabquant.sources.keyed import create_table_if_absent, load_delimited, rows_with_new_keys, unique_table_name
from tabquant.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", ["large_moves", "max_change", "align_closes"])
def test_streams_read_part_files_and_resume(spark, sf0001, scratch, job):
    tables = f"{scratch}/parts-{job}"
    path, output = f"{tables}/daily_quotes.parquet", f"{scratch}/resumed-{job}"
    every = read_table(spark, sf0001, "daily_quotes").where("symbol IS NOT NULL")
    stream = getattr(streams, f"stream_{job}")
    batch = getattr(quotes, {"max_change": "max_change_per_symbol"}.get(job, job))
    options = {}
    if job == "align_closes":
        options["symbols"] = [r.symbol for r in every.select("symbol").distinct().orderBy("symbol").limit(3).collect()]
    half = F.pmod(F.xxhash64("dt"), F.lit(2))
    for part in (0, 1):
        every.where(half == part).repartition(3).write.mode("append").parquet(path)
        found = stream(spark, tables, output=output, **options)
        expected = batch(spark, tables, **options)
        assert _rows(found.select(*expected.columns)) == _rows(expected)


def test_partitioned_table_keeps_its_rows_in_a_new_session(spark, sf0001, scratch):
    folder = f"{scratch}/by-date"
    first = quotes.quote_key_merge(spark, sf0001, location=folder, table="by_date", partition_by=["dt"]).count()
    spark.sql("DROP TABLE by_date")  # an external table: its files stay
    again = quotes.quote_key_merge(spark, sf0001, location=folder, table="by_date", partition_by=["dt"]).count()
    assert first == again > 0


def test_folders_with_one_ending_have_their_own_tables():
    assert unique_table_name("t", "/a/jan-quotes") != unique_table_name("t", "/a/feb-quotes")
    assert unique_table_name("t", "/a/jan-quotes/") == unique_table_name("t", "/a/jan-quotes")


def test_first_line_of_a_key_wins(spark, scratch):
    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/a.csv", "w") as file:
        file.write("dt,close\n2020-01-02,9.5\n2020-01-02,1.5\n2020-01-03,2\n")
    schema = spark.createDataFrame([], "dt date, close double").schema
    create_table_if_absent(spark, "first_lines", schema, f"{scratch}/first-lines")
    load_delimited(spark, f"{scratch}/lines", "first_lines", keys=["dt"])
    assert [r.close for r in spark.table("first_lines").orderBy("dt").collect()] == [9.5, 2.0]


def test_binned_area_keeps_heavy_neighbours_apart(spark):
    light = spark.range(3000).select((F.col("id") / 3000).alias("score"), (F.col("id") % 2).cast("double").alias("label"))
    heavy = lambda score, label: spark.range(100_000).select(F.lit(score).alias("score"), F.lit(label).alias("label"))
    scored = light.unionByName(heavy(0.50001, 1.0)).unionByName(heavy(0.50002, 0.0)).withColumn("model", F.lit("m"))
    exact, binned = area_under_roc(threshold_table(scored)).first(), binned_area_under_roc(scored).first()
    assert binned[1] == pytest.approx(exact[1], abs=0.01)


def test_append_to_buckets_leaves_stored_keys_in_place(spark, sf0001, scratch):
    folder, table = f"{scratch}/buckets", "quote_buckets"
    merge = lambda: quotes.quote_key_merge(spark, sf0001, table=table, location=folder, buckets=4)
    first = _rows(merge())
    every = read_table(spark, sf0001, "daily_quotes")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rows_with_new_keys(spark, every, table, ["symbol", "dt"], ["loaded_at"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    stored = plan[plan.index("daily_quotes.parquet"):]  # the batch's side ends with its scan
    assert "Bucketed: true" in stored and "Exchange" not in stored, plan
    spark.sql(f"DROP TABLE {table}")  # an external table: a new session finds its files in buckets
    assert _rows(merge()) == first
