"""Streaming jobs: drained streams equal the batch results, across micro-batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabquant.operators import quotes as ops
from tabquant.plans import quotes as batch
from tabquant.plans import check_sql, streams
from tabquant.sources import quote_files as qf
from tabquant.sources.keyed import append_new_keys, create_table_if_absent
from tabquant.streaming import quotes as sq
from tests.oracle import assert_same, duck, normalise

STREAM_JOBS = ["stream_large_moves", "stream_align_closes", "stream_yearly_average",
               "stream_yearly_best_symbol", "stream_max_change", "stream_parse_quote_files",
               "stream_quote_key_merge", "stream_monthly_bars"]


def _land_in_load_order(spark, tables, folder, parts):
    """Write the quotes as ``parts`` files in loaded_at order, one write per file."""
    quotes = spark.read.parquet(f"{tables}/daily_quotes.parquet")
    ranked = quotes.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "symbol", "dt")))
    for k in range(1, parts + 1):
        ranked.where(F.col("_part") == k).drop("_part").coalesce(1) \
            .write.mode("append").parquet(folder)
    return quotes


def test_restart_resumes_without_loss_or_repeats(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing_restart")
    out = os.path.join(scratch, "moves_restart")
    quotes = spark.read.parquet(f"{sf001}/daily_quotes.parquet")
    first, second = quotes.where("loaded_at < '2019-01-01'"), quotes.where("loaded_at >= '2019-01-01'")
    first.repartition(3).write.mode("append").parquet(landing)
    stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=1)
    sq.append_to_folder(sq.large_moves(stream), f"{out}/rows", f"{out}/checkpoint")
    second.repartition(2).write.mode("append").parquet(landing)
    stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=1)
    sq.append_to_folder(sq.large_moves(stream), f"{out}/rows", f"{out}/checkpoint")
    sq.append_to_folder(sq.large_moves(stream), f"{out}/rows", f"{out}/checkpoint")
    got = normalise([tuple(r) for r in spark.read.parquet(f"{out}/rows").collect()])
    want = normalise([tuple(r) for r in ops.large_moves(quotes).collect()])
    assert got == want


def test_multi_batch_aggregates_and_merge(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing_batches")
    quotes = _land_in_load_order(spark, sf001, landing, 5)
    out = os.path.join(scratch, "multi")

    stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=1)
    sq.rewrite_each_batch(sq.max_change(stream), f"{out}/maxima", f"{out}/ck_max")
    got = normalise([tuple(r) for r in spark.read.parquet(f"{out}/maxima").collect()])
    want = normalise([tuple(r) for r in ops.max_change_per_symbol(ops.with_percent_change(quotes)).collect()])
    assert got == want

    symbols = ops.pick_symbols(quotes, 3)
    stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=1)
    sq.append_to_folder(sq.aligned_closes(stream, symbols), f"{out}/aligned", f"{out}/ck_aligned")
    got = normalise([tuple(r) for r in spark.read.parquet(f"{out}/aligned").collect()])
    want = normalise([tuple(r) for r in ops.align_closes(quotes, symbols).collect()])
    assert got == want

    stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=2)
    for _ in range(2):  # the second run finds nothing new and changes nothing
        sq.merge_into_keyed_table(stream, "multi_keyed", f"{out}/keyed", ["symbol", "dt"],
                                  ["loaded_at"], f"{out}/ck_keyed")
    got = normalise([tuple(r) for r in spark.table("multi_keyed").collect()])
    want = normalise([tuple(r) for r in batch.quote_key_merge(
        spark, sf001, table="multi_keyed_batch", location=f"{out}/keyed_batch").collect()])
    assert got == want


def test_replayed_batch_changes_nothing(spark, sf0001, scratch):
    out = os.path.join(scratch, "replay")
    quotes = spark.read.parquet(f"{sf0001}/daily_quotes.parquet")
    sq_table = "replay_keyed"
    create_table_if_absent(spark, sq_table, quotes.schema, f"{out}/table")
    append_new_keys(spark, quotes, sq_table, ["symbol", "dt"], ["loaded_at"])
    before = spark.table(sq_table).count()
    append_new_keys(spark, quotes, sq_table, ["symbol", "dt"], ["loaded_at"])
    assert spark.table(sq_table).count() == before


def test_parse_stream_partitions_every_line(spark, sf001, scratch):
    out = os.path.join(scratch, "parse_stream")
    typed = streams.stream_parse_quote_files(spark, sf001, output=out).count()
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    lines = spark.read.parquet(f"{sf001}/quote_lines.parquet")
    kinds = {r["kind"]: r["count"] for r in qf.classify_lines(lines).groupBy("kind").count().collect()}
    assert typed == kinds.get("parsed", 0) and rejected == kinds.get("rejected", 0)


def test_date_partitioned_merge_prunes_and_matches(spark, sf0001, scratch):
    out = os.path.join(scratch, "partitioned_merge")
    landing = os.path.join(scratch, "landing_partitioned")
    quotes = _land_in_load_order(spark, sf0001, landing, 3)
    stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=1)
    sq.merge_into_keyed_table(stream, "dated_keyed", f"{out}/table", ["symbol", "dt"], ["loaded_at"],
                              f"{out}/checkpoint", partition_by=["dt"])
    got = normalise([tuple(r) for r in spark.table("dated_keyed").select(*quotes.columns).collect()])
    want = normalise([tuple(r) for r in batch.quote_key_merge(
        spark, sf0001, table="dated_keyed_batch", location=f"{out}/batch").collect()])
    assert got == want
    pruned = spark.table("dated_keyed").where("dt IN (DATE'2019-01-02')").select("symbol", "dt")
    assert "PartitionFilters: [isnotnull(dt" in pruned._jdf.queryExecution().executedPlan().toString()


def test_join_and_aggregate_state_survive_a_restart(spark, sf001, scratch):
    quotes = spark.read.parquet(f"{sf001}/daily_quotes.parquet")
    ranked = quotes.withColumn("_part", F.ntile(4).over(Window.orderBy("loaded_at", "symbol", "dt")))
    landing = os.path.join(scratch, "landing_state_restart")
    out = os.path.join(scratch, "state_restart")
    symbols = ops.pick_symbols(quotes, 3)

    def land(parts):
        for k in parts:
            ranked.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=1)
        sq.append_to_folder(sq.aligned_closes(stream, symbols), f"{out}/aligned", f"{out}/ck_aligned")
        stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=1)
        sq.rewrite_each_batch(sq.max_change(stream), f"{out}/maxima", f"{out}/ck_max")

    land([1, 2])
    run()
    land([3, 4])
    run()
    aligned = normalise([tuple(r) for r in spark.read.parquet(f"{out}/aligned").collect()])
    assert aligned == normalise([tuple(r) for r in ops.align_closes(quotes, symbols).collect()])
    maxima = normalise([tuple(r) for r in spark.read.parquet(f"{out}/maxima").collect()])
    assert maxima == normalise([tuple(r) for r in
                                ops.max_change_per_symbol(ops.with_percent_change(quotes)).collect()])


def test_empty_stream_leaves_empty_tables(spark, scratch):
    landing = os.path.join(scratch, "landing_empty")
    os.makedirs(landing, exist_ok=True)
    out = os.path.join(scratch, "empty_stream")
    stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA)
    sq.rewrite_each_batch(sq.max_change(stream), f"{out}/maxima", f"{out}/ck_max")
    maxima = spark.read.parquet(f"{out}/maxima")
    assert maxima.count() == 0 and maxima.columns == ["symbol", "max_pct_change"]


@pytest.mark.parametrize("parts, per_batch", [(1, 1), (6, 1), (6, 4)])
def test_monthly_bars_do_not_depend_on_the_cut(spark, sf001, scratch, parts, per_batch):
    landing, out = f"{scratch}/landing_bars_{parts}_{per_batch}", f"{scratch}/bars_{parts}_{per_batch}"
    _land_in_load_order(spark, sf001, landing, parts)
    stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=per_batch)
    sq.keep_monthly_bars(stream, f"bars_{parts}_{per_batch}", out, f"{out}/checkpoint")
    assert_same(sq.current_bars(spark, out), duck(sf001), check_sql()["stream_monthly_bars"])


def test_monthly_bars_survive_a_stop_between_quotes_and_bars(spark, scratch, monkeypatch):
    landing, out = f"{scratch}/landing_stopped_bars", f"{scratch}/stopped_bars"

    def land(*rows):
        spark.sql("SELECT * FROM VALUES " + ", ".join(rows) + " AS t(symbol, dt, open, high, low, close, volume, loaded_at)") \
            .selectExpr("symbol", "date(dt) dt", "double(open) open", "double(high) high", "double(low) low",
                        "double(close) close", "bigint(volume) volume", "0L open_int", "'f' file_name",
                        "timestamp(loaded_at) loaded_at").coalesce(1).write.mode("append").parquet(landing)

    def drain():
        stream = sq.read_stream(spark, landing, sq.QUOTE_SCHEMA, max_files_per_trigger=1)
        sq.keep_monthly_bars(stream, "stopped_bars", out, f"{out}/checkpoint")
        return sorted(tuple(r)[2:] for r in sq.current_bars(spark, out).collect())

    land("('A', '2020-01-03', 3, 4, 2, 3.5, 10, '2020-01-04')", "('A', '2020-01-02', NULL, 5, 0, 1, 1, '2020-01-04')")
    assert drain() == [(2, 3.0, 5.0, 0.0, 3.5, 11)]
    # a late date, a restatement that doesn't count and a date without prices
    land("('A', '2020-01-01', 9, 1, 1, 1, NULL, '2021-01-01')", "('A', '2020-01-03', 8, 99, 0, 8, 99, '2021-01-01')",
         "('A', '2020-01-31', NULL, NULL, NULL, NULL, NULL, '2021-01-01')")
    with monkeypatch.context() as patch:
        patch.setattr(ops, "monthly_bars", lambda quotes: 1 / 0)
        with pytest.raises(Exception):
            drain()
    assert [tuple(r)[2:] for r in sq.current_bars(spark, out).collect()] == [(2, 3.0, 5.0, 0.0, 3.5, 11)]
    assert drain() == [(4, 9.0, 5.0, 0.0, 3.5, 11)]
