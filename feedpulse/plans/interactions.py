"""Do experiments that run at the same time disturb each other?

Two things can go wrong. Users may not be split independently, so that one experiment's arms
hold different shares of the other's. Or one change may alter the effect of the other: then an
effect measured on the mix of both is not what users get later. Each pair of treatments
is compared in the four groups of users who got none, one, the other or both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.stats import chi2_upper_p, normal_two_sided_p
from feedpulse.operators.actions import clean_actions
from feedpulse.operators.calendar import resolve_range, utc_timestamp
from feedpulse.sources.tables import Tables


def overlapping_pairs(experiments: DataFrame, as_of) -> list[dict]:
    """Pairs of experiments with a common period, from the experiments' configuration; open ones end at ``as_of``."""
    as_text = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")  # collected times would take the process's time zone
    rows = experiments.select("exp_id", as_text("start_at").alias("start"), as_text(F.coalesce("end_at", utc_timestamp(as_of))).alias("end"), "groups").collect()
    pairs = [(a, b) for a in rows for b in rows if a["exp_id"] < b["exp_id"]]
    found = [{"a": a, "b": b, "start": max(a["start"], b["start"]), "end": min(a["end"], b["end"])} for a, b in pairs]
    return [pair for pair in found if pair["start"] < pair["end"]]


def interaction_cells(pairs: list[dict], assignments: DataFrame, actions: DataFrame) -> DataFrame:
    """Users, mean and variance of their CTR per pair of experiments and of arms: exp_a, exp_b, i, j, n, mean, var.

    Users logged in several arms of one of the two, and those without views in the common period, are left out.
    """
    units = assignments.groupBy("user_id", "exp_id").agg(F.min("exp_group").alias("arm"), F.max("exp_group").alias("other")).where("arm = other")
    periods = F.array(*(F.struct(F.lit(p["a"]["exp_id"]).alias("exp_a"), F.lit(p["b"]["exp_id"]).alias("exp_b"), utc_timestamp(p["start"]).alias("start"),
                                 utc_timestamp(p["end"]).alias("end")) for p in pairs))
    during = F.filter(periods, lambda p: (F.col("event_time") >= p["start"]) & (F.col("event_time") < p["end"]))
    # One row per user and pair before arms are joined.
    values = (actions.select("user_id", "action", F.explode(during).alias("p")).groupBy("user_id", "p.exp_a", "p.exp_b")
              .agg(F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes")).where("views > 0"))
    arm_of = lambda exp, name: units.select("user_id", F.col("exp_id").alias(exp), F.col("arm").alias(name))
    both = values.join(arm_of("exp_a", "i"), ["user_id", "exp_a"]).join(arm_of("exp_b", "j"), ["user_id", "exp_b"])
    ctr = F.col("likes") / F.col("views")
    return both.groupBy("exp_a", "exp_b", "i", "j").agg(F.count(F.lit(1)).alias("n"), F.avg(ctr).alias("mean"), F.var_samp(ctr).alias("var"))


def split_checks(cells: DataFrame) -> DataFrame:
    """P-value of a chi-square test that the two arms of users are independent, per pair of experiments."""
    pair = Window.partitionBy("exp_a", "exp_b")
    sums = cells.withColumns({"row": F.sum("n").over(Window.partitionBy("exp_a", "exp_b", "i")), "col": F.sum("n").over(Window.partitionBy("exp_a", "exp_b", "j")),
                              "total": F.sum("n").over(pair)})
    shares = sums.groupBy("exp_a", "exp_b", "total").agg(F.sum(F.col("n").cast("double") ** 2 / (F.col("row").cast("double") * F.col("col"))).alias("shares"),
                                                         ((F.count_distinct("i") - 1) * (F.count_distinct("j") - 1)).alias("df"))
    return shares.select("exp_a", "exp_b", chi2_upper_p(F.greatest(F.col("total") * (F.col("shares") - 1), F.lit(0.0)), F.col("df")).alias("split_p"))


def ab_experiment_interactions(experiments: DataFrame, assignments: DataFrame, actions: DataFrame, as_of) -> DataFrame:
    """One row per pair of overlapping experiments and of their treatment arms."""
    spark = experiments.sparkSession
    pairs = overlapping_pairs(experiments, as_of)
    arms = [(p["a"]["exp_id"], p["b"]["exp_id"], i, j) for p in pairs for i in p["a"]["groups"] for j in p["b"]["groups"] if i and j]
    planned = spark.createDataFrame(arms, "exp_a int, exp_b int, arm_a int, arm_b int")
    if not arms:
        nothing = {name: F.lit(None).cast(kind) for name, kind in (("users", "long"), *((c, "double") for c in (
            "effect_alone", "effect_with", "interaction", "z", "p_value", "p_adjusted")), ("split_ok", "boolean"))}
        return planned.withColumns(nothing)
    cells = interaction_cells(pairs, assignments, actions)
    entry = F.struct(F.concat_ws(":", "i", "j").alias("key"), F.struct("n", "mean", "var").alias("value"))
    tables = cells.groupBy("exp_a", "exp_b").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))  # a few arms each
    cell = lambda i, j: F.try_element_at("cells", F.concat_ws(":", i, j))
    none = F.lit("0")
    four = {"neither": cell(none, none), "only_a": cell("arm_a", none), "only_b": cell(none, "arm_b"), "both": cell("arm_a", "arm_b")}
    rows = planned.join(tables, ["exp_a", "exp_b"], "left").join(split_checks(cells), ["exp_a", "exp_b"], "left").withColumns(four)
    mean = lambda name: F.col(f"{name}.mean")
    add = lambda part: sum((part(name) for name in four), F.lit(0))
    deviation = F.sqrt(add(lambda name: F.col(f"{name}.var") / F.col(f"{name}.n")))
    effects = rows.withColumns({"users": add(lambda name: F.coalesce(F.col(f"{name}.n"), F.lit(0))).cast("long"),
                                "effect_alone": mean("only_a") - mean("neither"), "effect_with": mean("both") - mean("only_b")})
    tested = effects.withColumn("interaction", F.col("effect_with") - F.col("effect_alone")).withColumn(
        "z", F.when(deviation > 0, F.col("interaction") / deviation)).withColumn("p_value", normal_two_sided_p(F.col("z")))
    # Holm: the smallest of m p-values counts m times, the next m - 1 times, and none less than the one before. A row per pair of arms.
    ordered = Window.partitionBy(F.col("p_value").isNull()).orderBy("p_value", "exp_a", "exp_b", "arm_a", "arm_b")
    left = F.count("p_value").over(Window.partitionBy(F.col("p_value").isNull())) - F.row_number().over(ordered) + 1
    return (tested.withColumn("_holm", F.least(F.lit(1.0), F.col("p_value") * left))
            .withColumn("p_adjusted", F.when(F.col("p_value").isNotNull(), F.max("_holm").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
            .select("exp_a", "exp_b", "arm_a", "arm_b", "users", "effect_alone", "effect_with", "interaction", "z", "p_value", "p_adjusted",
                    (F.col("split_p") >= 0.001).alias("split_ok")))


def ab_experiment_interactions_job(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ab_experiment_interactions(t.experiments, t.exp_assignments, clean_actions(t.feed_actions), as_of or resolve_range(t.feed_actions)[1])
