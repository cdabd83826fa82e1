"""Distribution functions as Spark column expressions.

Spark has no erf or incomplete beta function, but every Spark distribution ships
Apache Commons Math. ``try_reflect`` calls its static special functions inside the
JVM (NULL in, NULL out), so p-values are computed on executors next to the data.
Quantiles for fixed parameters (alpha, power) are driver-side constants.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special."


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("try_reflect", F.lit(_SPECIAL + cls), F.lit(method),
                           *[a.cast("double") for a in args]).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return _call("Erf", "erfc", F.abs(z) / F.sqrt(F.lit(2.0)))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return _call("Beta", "regularizedBeta", x, df / 2.0, F.lit(0.5))


def chi2_upper_p(chi2: Column, df: Column) -> Column:
    """P(X >= chi2) for a chi-square variable with ``df`` degrees of freedom."""
    return F.when(df > 0, _call("Gamma", "regularizedGammaQ", df / 2.0, chi2 / 2.0))


def z_quantile(p: float) -> float:
    """Standard normal quantile, a constant for fixed parameters."""
    return NormalDist().inv_cdf(p)


def welch(n0: Column, m0: Column, v0: Column, n1: Column, m1: Column, v1: Column
          ) -> tuple[Column, Column, Column, Column]:
    """Welch's unequal-variance t-test from per-group moments.

    Returns (se, t, df, p_value); t, df and p are NULL when a group has under two
    members or the standard error is 0.
    """
    a, b = v0 / n0, v1 / n1
    se = F.sqrt(a + b)
    ok = (n0 >= 2) & (n1 >= 2) & (se > 0)
    t = F.when(ok, (m1 - m0) / se)
    df = F.when(ok, (a + b) * (a + b) / (a * a / (n0 - 1) + b * b / (n1 - 1)))
    return se, t, df, t_two_sided_p(t, df)
