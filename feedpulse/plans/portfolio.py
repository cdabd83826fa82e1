"""Nightly verdicts on all experiments at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.stats import welch
from feedpulse.operators.abtests import CONTROL, against_control
from feedpulse.operators.actions import clean_actions_between
from feedpulse.operators.calendar import resolve_range, utc_timestamp
from feedpulse.plans.experiments import ab_srm_check
from feedpulse.session import work_dir
from feedpulse.sources.tables import Tables


def unit_values(experiments: DataFrame, assignments: DataFrame, actions: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """(exp_id, arm, value): each unit's primary metric in its experiment's period.

    Starts and ends of all periods cut time into stretches. The logs are summed once per user
    and stretch, whatever the number of experiments that a user is in, and an experiment adds
    up the stretches of its period.
    """
    end = F.least(F.coalesce("end_at", utc_timestamp(as_of)), utc_timestamp(as_of))
    runs = experiments.select("exp_id", "primary_metric", "start_at", end.alias("end_at"))
    # A handful of times from the configuration table, as microseconds.
    cuts = sorted({t for r in runs.select(F.unix_micros("start_at"), F.unix_micros("end_at")).collect() for t in r})
    stretch = lambda at: sum(((F.unix_micros(at) >= F.lit(c)).cast("int") for c in cuts), F.lit(0))
    periods = runs.select("exp_id", "primary_metric", stretch("start_at").alias("first"), stretch("end_at").alias("after"))

    sent = messages.select("message_id", "sender_id", "sent_at").distinct()
    events = actions.select("user_id", "action", F.col("event_time").alias("at")).unionByName(
        sent.select(F.col("sender_id").alias("user_id"), F.lit("message").alias("action"), F.col("sent_at").alias("at")))
    sums = events.groupBy("user_id", stretch("at").alias("stretch")).agg(
        *(F.count_if(F.col("action") == a).alias(f"{a}s") for a in ("view", "like", "message")))

    units = (assignments.groupBy("exp_id", "user_id").agg(F.min("exp_group").alias("arm"), F.max("exp_group").alias("other"))
             .filter("arm = other").drop("other").join(F.broadcast(periods), "exp_id"))
    in_period = (F.col("stretch") >= F.col("first")) & (F.col("stretch") < F.col("after"))
    total = lambda c: F.coalesce(F.sum(F.when(in_period, F.col(c))), F.lit(0)).cast("double")
    value = (F.when(F.col("primary_metric") == "ctr", F.try_divide(total("likes"), total("views")))
             .when(F.col("primary_metric") == "likes_per_user", total("likes"))
             .when(F.col("primary_metric") == "messages_per_user", total("messages")))
    return units.join(sums, "user_id", "left").groupBy("exp_id", "primary_metric", "arm", "user_id").agg(
        value.alias("value")).select("exp_id", "arm", "value")


def experiment_portfolio_run(experiments: DataFrame, assignments: DataFrame, values: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Each treatment arm against control on its experiment's primary metric, with a verdict.

    P-values are corrected by Holm's method over an experiment's arms. An experiment whose
    arms have the wrong sizes is ``invalid``, whatever its metric says.
    """
    arms = experiments.select("exp_id", F.explode(F.array_union("groups", F.array(F.lit(CONTROL)))).alias("arm"))
    moments = values.groupBy("exp_id", "arm").agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"))
    pairs = against_control(arms.join(moments, ["exp_id", "arm"], "left").fillna(0, ["n"]), by=("exp_id",))
    *_, p = welch(*map(F.col, ("n0", "mean0", "var0", "n1", "mean1", "var1")))
    of_experiment = Window.partitionBy("exp_id")
    ranked = of_experiment.orderBy(F.asc_nulls_last("p_value"), "arm")
    left = F.count("p_value").over(of_experiment) - F.row_number().over(ranked) + 1
    tested = (pairs.withColumns({"diff": F.col("mean1") - F.col("mean0"), "p_value": p})
              .withColumn("scaled", F.least(F.lit(1.0), F.col("p_value") * left))
              .withColumn("p_adjusted", F.when(F.col("p_value").isNotNull(), F.max("scaled").over(
                  ranked.rowsBetween(Window.unboundedPreceding, 0)))))
    verdict = (F.when(F.col("mismatch"), "invalid").when(F.col("p_value").isNull(), "unknown")
               .when(F.col("p_adjusted") >= alpha, "no_difference").when(F.col("diff") > 0, "better").otherwise("worse"))
    return (tested.join(ab_srm_check(assignments, experiments).select("exp_id", "mismatch"), "exp_id", "left")
            .join(experiments.select("exp_id", F.col("primary_metric").alias("metric")), "exp_id")
            .select("exp_id", F.col("arm").cast("int"), "metric", "n0", "n1", "mean0", "mean1", "diff", "p_value",
                    "p_adjusted", verdict.alias("verdict")))


def experiment_portfolio_run_job(spark: SparkSession, base: str, as_of=None, out: str | None = None) -> DataFrame:
    """Judge all experiments that started before ``as_of`` and save the verdicts in ``out``.

    Each ``as_of`` has its own folder there, which a rerun replaces. By default it is the end
    of the last day with activity.
    """
    t = Tables(spark, base)
    first, end = resolve_range(t.feed_actions)
    as_of = as_of or end
    experiments = t.experiments.filter(F.col("start_at") < utc_timestamp(as_of))
    day_after = (as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])) + dt.timedelta(days=1)
    values = unit_values(experiments, t.exp_assignments, clean_actions_between(t.feed_actions, first, day_after), t.message_actions, as_of)
    saved = f"{out or work_dir(spark, 'experiment_verdicts')}/as_of={str(as_of).replace(' ', 'T').replace(':', '')}"
    verdicts = experiment_portfolio_run(experiments, t.exp_assignments, values)
    verdicts.write.mode("overwrite").parquet(saved)
    return spark.read.schema(verdicts.schema).parquet(saved)
