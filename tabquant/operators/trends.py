"""How tickers move over time: trend trades, yearly risk, missing sessions and next-day cases.

All functions take one row per ``symbol`` and ``dt``. A symbol's windows therefore
hold at most one row per calendar day, however often its quotes were loaded, and
tables with one row per date stay as small as the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabquant.functions.columns import exact_price, signed_return


def _by_date() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("dt")


def usable_closes(quotes: DataFrame) -> DataFrame:
    """Quotes with an exact close above 0; dates without one are left out."""
    return quotes.select("symbol", "dt", exact_price("close").alias("close")).where("close > 0")


def moving_average_trades(closes: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """The periods in which a symbol's short moving average was above its long one, with their returns.

    A symbol is bought on the first such date and sold on the next date after the
    last one; a period that is still open is valued at the last close. Averages are
    compared exactly and start once ``long`` quotes are there.
    """
    total = lambda n: F.sum("close").over(_by_date().rowsBetween(1 - n, 0))
    trend = closes.select("*", ((F.row_number().over(_by_date()) >= long) & (total(short) * long > total(long) * short))
                          .alias("up"), F.lead("dt").over(_by_date()).alias("next_dt"),
                          F.lead("close").over(_by_date()).alias("next_close"))
    starts = F.col("up") & ~F.lag("up", 1, False).over(_by_date())
    periods = trend.withColumn("starts", starts).withColumn("period", F.count_if("starts").over(_by_date()))
    trades = periods.where("up").groupBy("symbol", "period").agg(
        F.min("dt").alias("buy_dt"), F.min_by("close", "dt").alias("buy_close"),
        F.max_by(F.struct("next_dt", "next_close", "close"), "dt").alias("end"))
    worth = F.coalesce("end.next_close", "end.close")
    return trades.select("symbol", "buy_dt", "buy_close", F.col("end.next_dt").alias("sell_dt"),
                         F.col("end.next_close").alias("sell_close"),
                         signed_return(F.col("buy_close"), worth).alias("return_pct"))


def yearly_risk(closes: DataFrame) -> DataFrame:
    """Volatility, dependence on the market and worst fall of every symbol and year.

    The market's return on a date is the mean return of all symbols. A market whose
    returns differ by less than 1e-12, the noise of their arithmetic, doesn't vary.
    """
    before = F.lag("close").over(_by_date())
    peak = F.max("close").over(Window.partitionBy("symbol", "year").orderBy("dt"))
    daily = closes.withColumn("year", F.year("dt")).select(
        "symbol", "dt", "year", ((F.col("close") - before).cast("double") / before.cast("double")).alias("r"),
        ((peak - F.col("close")).cast("double") / peak.cast("double") * 100).alias("fall"))
    market = daily.groupBy("dt").agg(F.avg("r").alias("m"))
    told = F.col("r").isNotNull()
    varies = F.max(F.when(told, F.col("m"))) - F.min(F.when(told, F.col("m"))) > 1e-12
    beta = F.try_divide(F.covar_samp("r", "m"), F.var_samp(F.when(told, F.col("m"))))
    return daily.join(market, "dt").groupBy("symbol", "year").agg(
        F.count("r").alias("n_returns"), F.stddev_samp("r").alias("volatility"), F.when(varies, beta).alias("beta"),
        F.max("fall").alias("max_fall_pct")).where("n_returns > 0")


def session_gaps(days: DataFrame) -> DataFrame:
    """The runs of trading sessions that a symbol lacks between its first and last date.

    A date is a session if at least half of the symbols listed on it have a quote, so a
    stray date in a few files opens no gaps. ``days`` has the distinct symbols and dates.
    """
    marked = days.select("symbol", "dt", F.lag("dt").over(_by_date()).isNull().alias("opens"),
                         F.lead("dt").over(_by_date()).isNull().alias("closes"))
    events = marked.groupBy("dt").agg(F.count("*").alias("quoted"), F.count_if("opens").alias("opened"),
                                      F.count_if("closes").alias("closed"))
    # windows over one row per date
    upto, after = Window.orderBy("dt"), Window.orderBy("dt").rowsBetween(1, Window.unboundedFollowing)
    earlier = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    listed = F.sum("opened").over(upto) - F.coalesce(F.sum("closed").over(earlier), F.lit(0))
    calendar = events.select("dt", (2 * F.col("quoted") >= listed).alias("is_session"))
    session = F.when(F.col("is_session"), F.col("dt"))
    calendar = calendar.select("dt", "is_session", F.count(session).over(earlier).alias("n_before"),
                               F.max(session).over(earlier).alias("session_before"),
                               F.min(session).over(after).alias("session_after"))
    # quotes outside sessions don't end a gap, but the listed span may start or end with one
    known = marked.join(calendar, "dt").where("is_session OR opens OR closes")
    n_upto = F.col("n_before") + F.col("is_session").cast("long")
    pairs = known.select("symbol", F.lag("session_after").over(_by_date()).alias("first_missing"),
                         F.col("session_before").alias("last_missing"),
                         (F.col("n_before") - F.lag(n_upto).over(_by_date())).alias("n_sessions"))
    return pairs.where("n_sessions > 0")


def next_close_cases(closes: DataFrame, changes: int = 5) -> DataFrame:
    """One case per quote with ``changes`` changes up to it and a next quote to forecast.

    ``change_1`` is the latest change, in percent on a log scale. ``label`` is 1 if the
    next close, on ``next_dt``, is higher.
    """
    before = F.lag("close").over(_by_date())
    moves = closes.select("symbol", "dt", F.lead("dt").over(_by_date()).alias("next_dt"),
                          (F.lead("close").over(_by_date()) > F.col("close")).cast("double").alias("label"),
                          (100 * F.ln(F.col("close").cast("double") / before.cast("double"))).alias("change"))
    latest = [F.lag("change", i).over(_by_date()).alias(f"change_{i + 1}") for i in range(changes)]
    return moves.select("symbol", "dt", "next_dt", "label", *latest).where(
        F.col("next_dt").isNotNull() & F.col(f"change_{changes}").isNotNull())


def cutoff_date(cases: DataFrame, percent: int = 70) -> DataFrame:
    """One row: the earliest ``dt`` with at least ``percent`` % of all cases on or before it."""
    per_date = cases.groupBy("dt").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy("dt"))  # one row per date
    whole = F.sum("n").over(Window.partitionBy())
    return per_date.select("dt", (100 * upto >= percent * whole).alias("reached")).where("reached").agg(
        F.min("dt").alias("cutoff"))
