"""Quote jobs against the SQL stating their results, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from tabquant.operators import quotes as ops
from tabquant.plans import quotes as jobs

SQL_CHECKED = [
    "large_moves", "percent_change", "max_change_per_symbol", "rows_at_max_change",
    "top_twenty_moves", "align_closes", "yearly_average_closes", "yearly_greatest_average",
    "yearly_best_symbol", "yearly_average_by_symbol", "store_aligned_closes", "quote_key_merge",
    "quote_restatements", "yearly_return_ranking", "moving_average_trades", "symbol_risk_report", "quote_gap_report",
]


def _quotes(spark, rows):
    return spark.createDataFrame(
        [Row(symbol=s, dt=d, open=o, high=None, low=None, close=c, volume=1, open_int=0,
             file_name="f", loaded_at=dt.datetime(2020, 1, 1)) for s, d, o, c in rows],
        "symbol string, dt date, open double, high double, low double, close double, "
        "volume bigint, open_int bigint, file_name string, loaded_at timestamp")


def test_large_moves_is_strict_and_exact(spark):
    d = dt.date(2020, 1, 2)
    q = _quotes(spark, [("A", d, 10.0, 12.0), ("A", d, 10.0, 12.01), ("A", d, 10.0, 7.0),
                        ("A", d, None, 20.0)])
    got = sorted(r["close"] for r in ops.large_moves(q).collect())
    assert got == [7.0, 12.01]


def test_percent_change_ties_and_zero_open(spark):
    d = dt.date(2020, 1, 2)
    q = _quotes(spark, [("A", d, 10.0, 11.0), ("A", dt.date(2020, 1, 3), 20.0, 18.0),
                        ("A", dt.date(2020, 1, 4), 10.0, 10.0), ("A", dt.date(2020, 1, 5), 0.0, 5.0)])
    changes = ops.with_percent_change(q)
    got = sorted((r["dt"], r["pct_change"]) for r in changes.collect())
    assert [v for _, v in got] == [Decimal("10.00000"), Decimal("10.00000"), Decimal("0E-5"), None]
    at_max = ops.rows_at_max_change(changes).collect()
    assert sorted(r["dt"] for r in at_max) == [dt.date(2020, 1, 2), dt.date(2020, 1, 3)]


def test_percent_change_rounds_half_up(spark):
    # 1/3 of a percent step: 0.00001 apart opens show the rounding at the fifth decimal.
    d = dt.date(2020, 1, 2)
    q = _quotes(spark, [("A", d, 3.0, 3.00001), ("A", dt.date(2020, 1, 3), 8.0, 8.00001)])
    got = sorted(r["pct_change"] for r in ops.with_percent_change(q).collect())
    # 0.00001 / 3 * 100 = 0.000333.. -> 0.00033; 0.00001 / 8 * 100 = 0.000125 -> 0.00013
    assert got == [Decimal("0.00013"), Decimal("0.00033")]


def test_yearly_best_symbol_alignment(spark):
    d1, d2 = dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    q = _quotes(spark, [("A", d1, 1.0, 10.0), ("A", d2, 1.0, 30.0), ("B", d1, 1.0, 15.0),
                        ("C", d1, 1.0, 12.0), ("C", d2, 1.0, 12.0)])
    yearly = ops.yearly_average(ops.align_closes(q, ["A", "B", "C"]))
    best = ops.yearly_best_symbol(yearly, ["A", "B", "C"]).collect()
    assert [(r["year"], r["symbol"], r["avg_close"]) for r in best] == [(2020, "B", 15.0)]


def test_yearly_best_symbol_keeps_ties(spark):
    d1 = dt.date(2021, 5, 3)
    q = _quotes(spark, [("A", d1, 1.0, 9.0), ("B", d1, 1.0, 9.0), ("C", d1, 1.0, 3.0)])
    yearly = ops.yearly_average(ops.align_closes(q, ["A", "B", "C"]))
    best = ops.yearly_best_symbol(yearly, ["A", "B", "C"]).collect()
    assert sorted(r["symbol"] for r in best) == ["A", "B"]


def test_key_merge_is_idempotent(spark, sf0001, scratch):
    location = f"{scratch}/keyed_twice"
    first = jobs.quote_key_merge(spark, sf0001, table="keyed_twice", location=location).count()
    second = jobs.quote_key_merge(spark, sf0001, table="keyed_twice", location=location).count()
    assert first == second > 0


def test_store_aligned_closes_replaces(spark, sf0001, scratch):
    target = f"{scratch}/aligned_twice"
    n1 = jobs.store_aligned_closes(spark, sf0001, target=target).count()
    n2 = jobs.store_aligned_closes(spark, sf0001, target=target).count()
    assert n1 == n2 == jobs.align_closes(spark, sf0001).count()


def test_price_out_of_range_gives_null_not_failure(spark):
    q = _quotes(spark, [("A", dt.date(2020, 1, 2), 150000.0, 150010.0), ("A", dt.date(2020, 1, 3), 10.0, 11.0)])
    got = sorted((r["dt"], r["pct_change"]) for r in ops.with_percent_change(q).collect())
    assert got == [(dt.date(2020, 1, 2), None), (dt.date(2020, 1, 3), Decimal("10.00000"))]


def test_fewer_than_three_tickers_give_no_rows(spark):
    d = dt.date(2020, 1, 2)
    q = _quotes(spark, [("A", d, 1.0, 2.0), ("B", d, 1.0, 3.0)])
    symbols = ops.pick_symbols(q, 3)
    assert symbols == ["A", "B", None]
    yearly = ops.yearly_average(ops.align_closes(q, symbols))
    assert ops.yearly_best_symbol(yearly, symbols).count() == 0


@pytest.mark.parametrize("copies", [1, 3, 50])
def test_top_moves_with_repeats_crowding_the_top(spark, copies):
    rows = []
    for i in range(40):
        d = dt.date(2020, 1, 1) + dt.timedelta(days=i)
        times = copies if i < 5 else 1
        rows += [("A" if i % 2 else "B", d, 10.0, 10.0 + (40 - i) * 0.1)] * times
    q = _quotes(spark, rows)
    got = [tuple(r) for r in ops.top_moves(ops.with_percent_change(q), 20).collect()]
    changes = ops.with_percent_change(q).select("symbol", "dt", "pct_change").distinct().collect()
    want = sorted((tuple(r) for r in changes), key=lambda r: (-r[2], r[0], r[1]))[:20]
    assert [(rank, s, d, p) for rank, s, d, p in got] == [(i + 1, *t) for i, t in enumerate(want)]


def test_restatements_first_and_latest(spark):
    d = dt.date(2020, 1, 2)
    t0, t1, t2 = (dt.datetime(2020, 1, 2, 18), dt.datetime(2020, 1, 5, 18), dt.datetime(2020, 1, 9, 18))
    rows = [("A", d, 10.0, t1), ("A", d, 11.0, t0), ("A", d, 12.0, t2), ("A", d, 12.0, t2),
            ("B", d, 5.0, t0), ("B", d, 5.0, t1), ("C", d, None, t0), ("C", d, 7.0, t1)]
    q = spark.createDataFrame(rows, "symbol string, dt date, close double, loaded_at timestamp")
    got = [tuple(r) for r in ops.restatements(q).collect()]
    assert got == [("A", d, 11.0, 12.0, 3, 7.0)]


def test_a_price_too_large_for_exact_decimals_still_counts(spark):
    d = dt.date(2020, 1, 2)
    q = _quotes(spark, [("A", d, 1e15, 1.0), ("B", d, 1e15, 1e15), ("C", d, None, 1e15)])
    assert [r["symbol"] for r in ops.large_moves(q).collect()] == ["A"]


def test_yearly_returns_share_ranks_and_round_away_from_zero(spark):
    day = lambda n: dt.date(2020, 1, n)
    q = _quotes(spark, [("UP", day(1), None, 3.0), ("UP", day(5), None, 4.0), ("UP", day(9), None, None),
                        ("UP2", day(2), None, 6.0), ("UP2", day(3), None, 8.0), ("ONE", day(4), None, 5.0),
                        ("DOWN", day(1), None, 32.0), ("DOWN", day(2), None, 31.9999984), ("ZERO", day(1), None, 0.0),
                        ("ZERO", day(2), None, 1.0), ("NONE", day(1), None, None)])
    got = {r.symbol: (r.return_pct, r.rank_no) for r in ops.yearly_returns(q).collect()}
    third = Decimal("33.33333")
    assert got == {"UP": (third, 1), "UP2": (third, 1), "ONE": (0, 3), "DOWN": (0, 3), "ZERO": (None, None)}
    half = _quotes(spark, [("A", day(1), None, 200.0), ("A", day(2), None, 199.99999)])
    assert ops.yearly_returns(half).first().return_pct == Decimal("-0.00001")  # exactly -0.000005
