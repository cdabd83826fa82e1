"""Statistical comparisons of experiment arms as Spark aggregations.

Every test reduces its units to a few moments per arm (count, sums, variances,
covariances) with map-side partial aggregation, then joins each treatment arm's
row to the control row; only one row per arm ever reaches the final step.
Rank tests and resampling keep that shape: ranks come from a distributed sort of distinct values,
and bootstrap replicates are aggregated right after they are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import poisson1_quantile, safe_div, unit_uniform
from feedpulse.functions.stats import chi2_upper_p, normal_two_sided_p, welch, z_quantile
from feedpulse.operators.quantiles import counted_positions

CONTROL = 0


def arm_moments(units: DataFrame, value: str, arm: str = "arm", by: tuple[str, ...] = ()) -> DataFrame:
    """n, mean and sample variance of ``value`` per arm, over its non-NULL values.

    An arm that has only NULLs keeps its row, with n = 0.
    """
    return units.groupBy(*by, arm).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                   F.var_samp(value).alias("var"))


def with_planned_arms(moments: DataFrame, arms: list[int] | None) -> DataFrame:
    """``moments`` with a row for every planned arm, also for one that got no units; counts are 0 there."""
    if not arms:
        return moments
    planned = moments.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, arms))).alias("arm"))
    return planned.join(moments, "arm", "full").fillna(0, [c for c in ("n", "c") if c in moments.columns])


def against_control(moments: DataFrame, arm: str = "arm", by: tuple[str, ...] = ()) -> DataFrame:
    """Pair every treatment arm's row (suffix 1) with the control row (suffix 0).

    ``moments`` has one row per arm (and ``by`` group), so the control values are
    spread to the treatment rows with a window over that small table, not a join.
    """
    cols = [c for c in moments.columns if c not in (arm, *by)]
    group = Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    control = [F.first(F.when(F.col(arm) == CONTROL, F.col(c)), ignorenulls=True).over(group).alias(c + "0")
               for c in cols]
    return (moments.select(*by, arm, *[F.col(c).alias(c + "1") for c in cols], *control)
            .filter(F.col(arm) != CONTROL))


def welch_test(units: DataFrame, value: str, by: tuple[str, ...] = (), arms: list[int] | None = None) -> DataFrame:
    """Welch t-test of ``value`` for each treatment arm against control."""
    pairs = against_control(with_planned_arms(arm_moments(units, value, by=by), arms), by=by)
    se, t, df, p = welch(F.col("n0"), F.col("mean0"), F.col("var0"),
                         F.col("n1"), F.col("mean1"), F.col("var1"))
    diff = F.col("mean1") - F.col("mean0")
    return pairs.select(*by, "arm", F.coalesce("n0", F.lit(0)).cast("bigint").alias("n0"),
                        F.col("n1").cast("bigint"), "mean0", "mean1", diff.alias("diff"),
                        F.when(F.col("mean0") != 0, diff / F.col("mean0")).alias("lift"),
                        se.alias("se"), t.alias("t_stat"), df.alias("df"), p.alias("p_value"))


def mann_whitney(units: DataFrame, value: str, arms: list[int]) -> DataFrame:
    """Mann-Whitney U of each treatment arm against control, tie-corrected normal z.

    Each treatment arm is pooled with the control units, equal values are counted, and
    the distinct values are sorted globally; a tie group's mid-rank comes from its
    position and size, so no arm is ranked inside a single task.
    """
    v = units.filter(F.col(value).isNotNull()).select("arm", F.col(value).cast("double").alias("x"))
    treat_arms = [int(a) for a in arms if int(a) != CONTROL]
    control = (v.filter(F.col("arm") == CONTROL)
               .select(F.explode(F.array(*[F.lit(a) for a in treat_arms])).alias("pair"), "x",
                       F.lit(0).alias("is_t")))
    pooled = (v.filter(F.col("arm") != CONTROL)
              .select(F.col("arm").alias("pair"), "x", F.lit(1).alias("is_t"))
              .unionByName(control))
    values = counted_positions(pooled, ["pair"], "x", (F.sum("is_t").alias("t1"),)).withColumnRenamed("_n", "t")
    first = values.groupBy("pair").agg(F.min("_pos").alias("_first"))
    ties = values.join(first, "pair").withColumn("mid", F.col("_pos") - F.col("_first") + (F.col("t") + 1) / 2.0)
    per = ties.groupBy("pair").agg(
        F.sum(F.col("t1") * F.col("mid")).alias("r1"), F.sum("t1").alias("n1"),
        F.sum(F.col("t") - F.col("t1")).alias("n0"),
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("tie"))
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    n = n0 + n1
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    var = n0 * n1 / 12.0 * ((n + 1) - F.col("tie") / (n * (n - 1)))
    ok = (n0 > 0) & (n1 > 0) & (var > 0)
    z = F.when(ok, (u - n0 * n1 / 2.0) / F.sqrt(var))
    return per.select(F.col("pair").alias("arm"), F.col("n0").cast("bigint"), F.col("n1").cast("bigint"),
                      u.alias("u"), z.alias("z"), normal_two_sided_p(z).alias("p_value"))


def proportion_test(units: DataFrame, flag: str, alpha: float = 0.05, arms: list[int] | None = None) -> DataFrame:
    """Two-proportion z-test (pooled) with an unpooled confidence interval."""
    m = units.groupBy("arm").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(flag).cast("bigint")).alias("c"))
    pr = against_control(with_planned_arms(m, arms))
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    p0, p1 = safe_div(F.col("c0"), n0), safe_div(F.col("c1"), n1)
    pool = safe_div(F.col("c0") + F.col("c1"), n0 + n1)
    se_pool = F.sqrt(pool * (1 - pool) * (safe_div(F.lit(1), n0) + safe_div(F.lit(1), n1)))
    se = F.sqrt(p0 * (1 - p0) / n0 + p1 * (1 - p1) / n1)
    ok = (n0 > 0) & (n1 > 0)
    diff = F.when(ok, p1 - p0)
    z = F.when(ok & (se_pool > 0), diff / se_pool)
    zc = z_quantile(1 - alpha / 2)
    ci_ok = ok & (se > 0)
    return pr.select("arm", F.col("n0").cast("bigint"), F.col("n1").cast("bigint"),
                     F.col("c0").cast("bigint"), F.col("c1").cast("bigint"), diff.alias("diff"),
                     z.alias("z"), normal_two_sided_p(z).alias("p_value"),
                     F.when(ci_ok, diff - zc * se).alias("ci_low"), F.when(ci_ok, diff + zc * se).alias("ci_high"))


def ratio_moments(units: DataFrame, y: str, x: str, by: tuple[str, ...] = ("arm",)) -> DataFrame:
    """Per group: n, R = sum y / sum x and its delta-method variance V."""
    m = units.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(x).alias("sx"),
        F.avg(x).alias("mx"), F.var_samp(y).alias("vy"), F.var_samp(x).alias("vx"),
        F.covar_samp(y, x).alias("cxy"))
    r = F.when(F.col("sx") != 0, F.col("sy") / F.col("sx"))
    v = (F.col("vy") - 2 * r * F.col("cxy") + r * r * F.col("vx")) / (F.col("n") * F.col("mx") * F.col("mx"))
    return m.select(*by, "n", r.alias("r"), F.when((F.col("n") >= 2) & (F.col("sx") != 0), v).alias("v"))


def ratio_delta_test(units: DataFrame, y: str = "likes", x: str = "views", alpha: float = 0.05, arms: list[int] | None = None) -> DataFrame:
    """Ratio-of-sums comparison (such as CTR) with delta-method variance."""
    pr = against_control(with_planned_arms(ratio_moments(units, y, x), arms))
    diff = F.col("r1") - F.col("r0")
    sv = F.col("v0") + F.col("v1")
    ok = sv > 0
    z = F.when(ok, diff / F.sqrt(sv))
    zc = z_quantile(1 - alpha / 2)
    return pr.select("arm", F.col("n0").cast("bigint"), F.col("n1").cast("bigint"), "r0", "r1",
                     diff.alias("diff"), z.alias("z"), normal_two_sided_p(z).alias("p_value"),
                     F.when(ok, diff - zc * F.sqrt(sv)).alias("ci_low"),
                     F.when(ok, diff + zc * F.sqrt(sv)).alias("ci_high"))


def poisson_bootstrap(units: DataFrame, y: str = "likes", x: str = "views", replicates: int = 200,
                      salt: str = "boot", alpha: float = 0.05, arms: list[int] | None = None) -> DataFrame:
    """Percentile interval of the ratio difference from Poisson(1) unit weights.

    The weight of a unit in replicate b is a pure function of (salt, b, user_id),
    so replicates are reproducible and need no shuffle of the units; each unit is
    expanded into its replicates and summed per (arm, replicate) right away.
    """
    rep = units.select("user_id", "arm", y, x, F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b"))
    w = poisson1_quantile(unit_uniform(F.concat(F.lit(salt), F.col("b").cast("string")), "user_id"))
    sums = (rep.withColumn("w", w).groupBy("arm", "b")
            .agg(F.sum(F.col("w") * F.col(y)).alias("wy"), F.sum(F.col("w") * F.col(x)).alias("wx")))
    ratio = sums.select("arm", "b", F.when(F.col("wx") != 0, F.col("wy") / F.col("wx")).alias("r"))
    ctl = ratio.filter(F.col("arm") == CONTROL).select("b", F.col("r").alias("r0"))
    diffs = (ratio.filter(F.col("arm") != CONTROL).join(ctl, "b", "left")
             .select("arm", (F.col("r") - F.col("r0")).alias("d")))
    ci = diffs.filter(F.col("d").isNotNull()).groupBy("arm").agg(
        F.percentile("d", F.lit(alpha / 2)).alias("ci_low"),
        F.percentile("d", F.lit(1 - alpha / 2)).alias("ci_high"),
        F.count(F.lit(1)).alias("replicates_used"))
    point = with_planned_arms(ratio_moments(units, y, x).select("arm", "r"), arms)
    pr = against_control(point)
    base = pr.select("arm", (F.col("r1") - F.col("r0")).alias("diff"))
    return base.join(ci, "arm", "left").select(
        "arm", "diff", "ci_low", "ci_high",
        F.coalesce("replicates_used", F.lit(0)).cast("bigint").alias("replicates_used"))


def srm_chi2(counts: DataFrame) -> DataFrame:
    """Chi-square of observed units against expected per experiment.

    ``counts`` has (exp_id, arm, observed, weight); returns exp_id, units, chi2, df, p_value.
    """
    tot = counts.groupBy("exp_id").agg(F.sum("observed").alias("units"), F.sum("weight").alias("wsum"),
                                       F.count(F.lit(1)).alias("arms"))
    j = counts.join(tot, "exp_id")
    exp = F.col("units") * F.col("weight") / F.col("wsum")
    part = F.when(exp > 0, (F.col("observed") - exp) ** 2 / exp).otherwise(F.lit(0.0))
    agg = j.groupBy("exp_id", "units", "arms").agg(F.sum(part).alias("chi2"))
    df = (F.col("arms") - 1).cast("int")
    return agg.select("exp_id", F.col("units").cast("bigint"), "chi2", df.alias("df"),
                      chi2_upper_p(F.col("chi2"), df).alias("p_value"))
