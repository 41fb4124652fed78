"""Column expressions shared by several operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A quote price as stored in a quote table: five decimals, up to 99999.99999.
PRICE_TYPE = DecimalType(10, 5)
# An open-to-close percentage change, stored at five decimals.
PCT_TYPE = DecimalType(18, 5)
# Prices compared at four decimals, the precision quotes are published with.
CENTS4_TYPE = DecimalType(18, 4)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_price(c: str | Column) -> Column:
    """A price as an exact decimal rounded half-up to five places.

    A price that does not fit ``DECIMAL(10,5)`` becomes NULL rather than
    failing the whole job.
    """
    return col(c).try_cast(PRICE_TYPE)


def percent_change(open_: str | Column, close: str | Column) -> Column:
    """``|open - close| / open * 100`` in exact decimal arithmetic, rounded half-up to 5 places.

    The division is carried at 16 decimals before the final rounding. With both
    prices at five decimals and below 10^5, the exact quotient can never sit
    within 10^-16 of a rounding midpoint without being on it, so this equals
    rounding the exact quotient. A zero or NULL open, or a NULL close, gives NULL.
    """
    o, c = exact_price(open_), exact_price(close)
    return F.try_divide(F.abs(o - c) * F.lit(100), o).cast(PCT_TYPE)


def abs_move_above(open_: str | Column, close: str | Column, threshold: float) -> Column:
    """``|close - open| > threshold`` on prices rounded to four decimals, compared exactly.

    Prices of 10^14 and more, which have no four exact decimals as doubles, are compared as they are.
    """
    o, c = col(open_), col(close)
    exact = F.abs(c.try_cast(CENTS4_TYPE) - o.try_cast(CENTS4_TYPE)) > F.lit(Decimal(str(threshold)))
    return F.coalesce(exact, F.abs(c - o) > F.lit(float(threshold)))


def signed_return(first: Column, last: Column) -> Column:
    """``(last - first) / first * 100`` of exact prices, rounded half away from zero to 5 places.

    NULL if ``first`` is 0; exact for the reason given at :func:`percent_change`.
    """
    return F.try_divide((last - first) * F.lit(100), first).cast(PCT_TYPE)


def seeded_bucket(key: str | Column, seed: int | str, buckets: int = 10_000) -> Column:
    """A repeatable pseudo-random bucket in ``[0, buckets)`` from a key and a seed.

    The first 32 bits of ``md5('<seed>:<key>')`` decide the bucket, so rows with the
    same key always land together and the result does not depend on partitioning,
    ordering or the engine evaluating it.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, and 0 when ``den`` is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


_STEP = 32


def with_bucket_index(bounds: Column) -> Column:
    """Every 32nd of the ascending ``bounds``: the coarse index used by :func:`count_below`.

    Computed once per group, beside the bounds, so each lookup scans only the
    short coarse array and one run of 31 bounds.
    """
    return F.filter(bounds, lambda b, i: (i + 1) % _STEP == 0)


def count_below(bounds: Column, coarse: Column, value: Column) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``.

    The coarse count pins the value to one run of 32 bounds (the bounds are
    sorted), and only that run is scanned next: about ``m / 32 + 31``
    comparisons for ``m`` bounds instead of ``m``.
    """
    runs = F.size(F.filter(coarse, lambda b: b < value))
    window = F.slice(bounds, runs * _STEP + 1, _STEP - 1)
    return runs * _STEP + F.size(F.filter(window, lambda b: b < value))
