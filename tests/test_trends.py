"""Trend trades, risk, gaps, forecasts and loan odds against hand-worked cases and plain solvers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from tabquant.operators import trends
from tabquant.operators.calibration import calibrated_scores
from tabquant.plans import loans, quotes
from tabquant.sources.tables import read_table
from tests.oracle import duck

START = dt.date(2020, 1, 1)


def _day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def _closes(spark, **series):
    rows = [(s, _day(i), Decimal(str(c))) for s, values in series.items() for i, c in enumerate(values) if c is not None]
    return spark.createDataFrame(rows, "symbol string, dt date, close decimal(10,5)")


def _newton(x, y, weight=None, reg=0.0, free=()):
    """Logistic weights at the optimum; columns in ``free`` bear no penalty."""
    weight = np.ones(len(y)) if weight is None else weight
    penalty = np.full(x.shape[1], reg)
    penalty[list(free)] = 0
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - y)) / weight.sum() + penalty * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x / weight.sum() + np.diag(penalty)
        w -= np.linalg.solve(bend, slope)
    return w


def test_trades_open_and_closed(spark):
    closes = _closes(spark, A=[3, 2, 1, 2, 4, 2, 1, 1, 5, 6], B=[1, 1, 1, 1], C=[1, 2])
    got = [tuple(r) for r in trends.moving_average_trades(closes, short=1, long=3).orderBy("buy_dt").collect()]
    assert got == [("A", _day(3), Decimal(2), _day(5), Decimal(2), Decimal(0)),
                   ("A", _day(8), Decimal(5), None, None, Decimal(20))]


def test_later_quotes_leave_closed_trades_alone(spark, sf001):
    closes = trends.usable_closes(read_table(spark, sf001, "daily_quotes").dropDuplicates(["symbol", "dt"])).cache()
    cut = closes.where("dt <= DATE'2015-06-30'")
    whole, part = trends.moving_average_trades(closes), trends.moving_average_trades(cut)
    closed = lambda df: {tuple(r) for r in df.where("sell_dt <= DATE'2015-06-30'").collect()}
    assert closed(whole) == closed(part) != set()


def test_risk_of_a_market_of_one(spark):
    rows = {r.symbol: r for r in trends.yearly_risk(_closes(spark, A=[10, 11, "12.1", "13.31"])).collect()}
    assert rows["A"].n_returns == 3 and rows["A"].beta is None and rows["A"].max_fall_pct == 0
    moving = trends.yearly_risk(_closes(spark, A=[10, 20, 5, 10], B=[7, 7], C=[1])).collect()
    found = {r.symbol: r for r in moving}
    assert set(found) == {"A", "B"}  # one close has no return
    assert found["A"].max_fall_pct == 75 and (found["B"].volatility, found["B"].beta) == (None, None)


def test_gaps_span_stray_quotes_and_open_none_for_them(spark):
    full = [1] * 9
    closes = _closes(spark, A=full[:4] + [None] + full[:4], B=full[:4] + [None] + full[:4],
                     C=full[:4] + [None] + full[:4], D=[1, 1, None, None, 1, None, None, 1], E=[None, 1, 1])
    got = [tuple(r) for r in trends.session_gaps(closes.select("symbol", "dt")).collect()]
    # day 4 has a quote of D alone: no session, so it neither ends D's gap nor opens one for the others
    assert got == [("D", _day(2), _day(6), 4)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_missing_and_quoted_sessions_add_up(spark, request, which):
    tables = request.getfixturevalue(which)
    missing = {r[0]: r[1] for r in quotes.quote_gap_report(spark, tables).groupBy("symbol").sum("n_sessions").collect()}
    for symbol, quoted, listed in duck(tables).sql("""
            WITH days AS (SELECT DISTINCT symbol, dt FROM daily_quotes),
            spans AS (SELECT symbol, min(dt) a, max(dt) b FROM days GROUP BY symbol),
            sessions AS (SELECT c.dt FROM (SELECT dt, count(*) n FROM days GROUP BY dt) c, spans
                         WHERE c.dt BETWEEN a AND b GROUP BY c.dt, n HAVING 2 * n >= count(*))
            SELECT symbol, (SELECT count(*) FROM days d JOIN sessions USING (dt) WHERE d.symbol = s.symbol),
                   (SELECT count(*) FROM sessions WHERE dt BETWEEN a AND b) FROM spans s""").fetchall():
        assert quoted + missing.get(symbol, 0) == listed


def test_forecast_equals_newton(spark, sf001, scratch):
    output = f"{scratch}/next_close"
    found = {(r.symbol, r.dt): r for r in quotes.next_close_direction(spark, sf001, output).collect()}
    series = {}
    for symbol, day, close in duck(sf001).sql("""
            SELECT symbol, dt, close FROM (SELECT * FROM daily_quotes
            QUALIFY row_number() OVER (PARTITION BY symbol, dt ORDER BY loaded_at) = 1)
            WHERE close > 0 AND close < 99999 ORDER BY symbol, dt""").fetchall():
        series.setdefault(symbol, []).append((day, close))
    cases = []
    for symbol, values in series.items():
        days, closes = [d for d, _ in values], np.array([c for _, c in values])
        change = 100 * np.diff(np.log(closes))
        cases += [(symbol, days[i], days[i + 1], float(closes[i + 1] > closes[i]), change[i - 5:i][::-1])
                  for i in range(5, len(days) - 1)]
    dates = sorted(c[1] for c in cases)
    cutoff = dates[-(-7 * len(dates) // 10) - 1]
    known = [c for c in cases if c[2] <= cutoff]
    w = _newton(np.array([c[4] for c in known]), np.array([c[3] for c in known]))
    later = [c for c in cases if c[1] > cutoff]
    assert len(later) == len(found) > 0
    right = 0
    for symbol, day, _, label, x in later:
        row = found[symbol, day]
        assert row.label == label and row.probability == pytest.approx(1 / (1 + np.exp(-x @ w)), rel=1e-3)
        assert row.prediction == float(row.probability >= 0.5)
        right += row.prediction == label
    assert spark.read.parquet(f"{output}/accuracy").first().accuracy == pytest.approx(right / len(later))
    assert spark.read.parquet(f"{output}/confusion_matrix").agg({"n": "sum"}).first()[0] == len(later)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_denial_odds_equal_newton(spark, request, which):
    tables = request.getfixturevalue(which)
    found = {(r.feature, r.value): r for r in loans.loan_denial_odds(spark, tables).collect()}
    rows = duck(tables).sql("""
        WITH once AS (
          SELECT record_id, any_value(lower(trim(action_taken_name))) AS action, any_value(applicant_income_000s) AS income,
                 any_value(loan_amount_000s) AS amount, any_value(lower(trim(loan_type_name))) AS loan_type,
                 any_value(lower(trim(loan_purpose_name))) AS purpose, any_value(lower(trim(applicant_ethnicity_name))) AS ethnicity
          FROM loan_records GROUP BY record_id)
        SELECT (action LIKE '%denied%')::INT, income, amount, loan_type, purpose, ethnicity FROM once
        WHERE action IN ('loan originated', 'application approved but not accepted', 'application denied by financial institution')
          AND income > 0 AND amount > 0 AND loan_type <> '' AND purpose <> '' AND ethnicity <> ''""").fetchall()
    denied = np.array([r[0] for r in rows], float)
    columns, names, expected = [np.ones(len(rows))], [None], set()
    for i, feature in [(1, "income"), (2, "loan_amount")]:
        columns.append(np.log2([r[i] for r in rows]))
        names.append((feature, ""))
    for i, feature in [(3, "loan_type"), (4, "loan_purpose"), (5, "ethnicity")]:
        values = [r[i] for r in rows]
        base, *others = sorted(set(values), key=lambda v: (-values.count(v), v))
        assert found[feature, base].odds_ratio == 1
        expected.add((feature, base))
        for value in others:
            columns.append(np.array([v == value for v in values], float))
            names.append((feature, value))
            row = found[feature, value]
            assert (row.n, row.n_denied) == (columns[-1].sum(), columns[-1] @ denied)
    w = _newton(np.array(columns).T, denied, reg=1e-4, free=[0])
    assert set(found) == expected | set(names[1:])
    for name, weight in zip(names[1:], w[1:]):
        assert found[name].odds_ratio == pytest.approx(np.exp(weight), rel=1e-3)


def test_calibration_keeps_its_laws(spark):
    draw = random.Random(5)
    rows = [("m", draw.choice([0.1, 0.5, 0.9, 1e300, -5.0, 0.0]), float(draw.random() < 0.5)) for _ in range(200)]
    rows += [("rising", float(s), float(k < s)) for s in range(4) for k in range(3)] + [("m", None, 1.0), ("m", 0.5, None)]
    found = calibrated_scores(spark.createDataFrame(rows, "model string, score double, label double")).collect()
    for model in ("m", "rising"):
        steps = sorted((r for r in found if r.model == model), key=lambda r: r.score)
        values = [r.calibrated for r in steps]
        assert all(a <= b + 1e-12 for a, b in zip(values, values[1:])) and 0 <= values[0] and values[-1] <= 1
        assert sum(r.n * r.calibrated for r in steps) == pytest.approx(sum(r.n_positive for r in steps))
    assert all(r.calibrated == pytest.approx(r.observed_rate) for r in found if r.model == "rising")


def test_empty_tables(spark):
    closes = spark.createDataFrame([], "symbol string, dt date, close decimal(10,5)")
    assert trends.moving_average_trades(closes).isEmpty() and trends.yearly_risk(closes).isEmpty()
    assert trends.session_gaps(closes.select("symbol", "dt")).isEmpty()
    assert trends.cutoff_date(trends.next_close_cases(closes)).first().cutoff is None
    assert calibrated_scores(spark.createDataFrame([], "model string, score double, label double")).isEmpty()
