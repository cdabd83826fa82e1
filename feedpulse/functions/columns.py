"""Column expressions shared by the jobs: label normalisation, validity, hashing.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and can be pushed towards the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_KINDS = ("view", "like")
# Upper bounds of the age bands used in demographic reports, with their labels.
AGE_BANDS = ((17, "13-17"), (24, "18-24"), (34, "25-34"), (44, "35-44"), (54, "45-54"), (90, "55+"))
MIN_AGE, MAX_AGE = 13, 90


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_label(c: str | Column) -> Column:
    """Trimmed, lower-cased text: how free-form labels are compared."""
    return F.lower(F.trim(col(c)))


def slice_label(c: str | Column) -> Column:
    """Trimmed, lower-cased label with NULL shown as ``unknown``."""
    return F.coalesce(norm_label(c), F.lit("unknown"))


def canonical_os(c: str | Column = "os") -> Column:
    """``Android`` or ``iOS`` matched without case or surrounding blanks, else NULL."""
    n = norm_label(c)
    return F.when(n == "android", F.lit("Android")).when(n == "ios", F.lit("iOS"))


def utc_day(c: str | Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(col(c))


def clock_ok(event: str | Column, received: str | Column, max_delay_days: int = 7) -> Column:
    """Event time not after arrival and not more than ``max_delay_days`` before it."""
    e, r = col(event), col(received)
    return (e <= r) & (e >= r - F.make_dt_interval(F.lit(max_delay_days)))


def feed_action_valid(max_delay_days: int = 7) -> Column:
    """A usable feed action row: user, time and a view/like label, and a sane clock."""
    return (F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
            & F.coalesce(norm_label("action").isin(*FEED_KINDS), F.lit(False))
            & F.coalesce(clock_ok("event_time", "received_at", max_delay_days), F.lit(False)))


def age_band(c: str | Column = "age") -> Column:
    """Age band label for ages 13 to 90, else ``unknown``."""
    a = col(c)
    expr = F.when(a.isNull() | (a < MIN_AGE) | (a > MAX_AGE), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(a <= upper, F.lit(label))
    return expr


def unit_hash(salt: str | Column, key: str | Column) -> Column:
    """h(salt, key): first 8 hex digits of md5(salt ':' key) as an integer in [0, 2^32)."""
    s = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(s, F.lit(":"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_uniform(salt: str | Column, key: str | Column) -> Column:
    """h(salt, key) / 2^32, a stable pseudo-uniform number in [0, 1)."""
    return unit_hash(salt, key) / F.lit(float(2 ** 32))


def poisson1_quantile(u: Column) -> Column:
    """Smallest k >= 0 with P(Poisson(1) <= k) > u, for u in [0, 1)."""
    expr = None
    k, pmf, cdf = 0, math.exp(-1.0), 0.0
    # Beyond k = 20 the Poisson(1) tail is below 2^-32, the resolution of u.
    while k <= 20:
        cdf += pmf
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        k += 1
        pmf /= k
    return expr.otherwise(F.lit(k))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
