"""How alert rules would have done on past data, to choose their sensitivity."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.operators.calendar import utc_timestamp
from feedpulse.plans.anomaly import FEED_METRICS, range_inputs, rule_baselines, rule_configs, series_for_configs
from feedpulse.sources.tables import literal_table

#: Closer to a bound than this is not outside, so that rounding decides nothing.
TOLERANCE = 1e-9

_TRIAL = ("rule_id int, cfg int, metric string, area string, minutes int, detector string, "
          "lookback_factor int, lookback int, k double")


def alert_rule_backtest(actions: DataFrame, messages: DataFrame, rules: list, incidents: DataFrame, start, end,
                        lookback_factors=(1, 2), k_percents=(50, 75, 100, 150, 200)) -> DataFrame:
    """Flagged buckets and caught incidents of every rule with scaled lookback and k.

    The logs are aggregated once for all rules. A baseline is computed once per rule and
    lookback; the values of k only move its bounds. ``rules`` are the rows of the rule table.
    """
    spark = actions.sparkSession
    configs = rule_configs(rules)
    trials = literal_table(spark, [
        (r["rule_id"], configs.index((r["bucket_minutes"], r["slice_by"])), r["metric"],
         "feed" if r["metric"] in FEED_METRICS else "messenger", r["bucket_minutes"], r["detector"],
         factor, r["lookback"] * factor, r["k"]) for r, factor in product(rules, lookback_factors)], T.StructType.fromDDL(_TRIAL))
    percents = F.explode(F.array(*map(F.lit, k_percents))).alias("k_percent")
    keys = ["rule_id", "lookback_factor", "k_percent"]

    scoped = series_for_configs(actions, messages, start, end, configs).join(F.broadcast(trials), ["cfg", "metric"])
    scored = rule_baselines(scoped, ("rule_id", "lookback_factor"),
                            {(r["detector"], r["lookback"] * f) for r, f in product(rules, lookback_factors)})
    reach = F.col("k") * F.col("k_percent") / 100 * F.col("spread")
    outside = (F.col("value") < F.col("low") - reach - TOLERANCE) | (F.col("value") > F.col("high") + reach + TOLERANCE)
    flagged = scored.select("*", percents).filter(outside)

    spans = incidents.select("area", "incident_id", "started_at", "ended_at")

    def overlaps(lo, hi):
        return (F.col("started_at") < hi) & (F.col("ended_at").isNull() | (F.col("ended_at") > lo))

    b, i = flagged.alias("b"), spans.alias("i")
    bucket_end = F.col("bucket") + F.make_dt_interval(mins=F.col("minutes"))
    per_bucket = (b.join(i, (F.col("b.area") == F.col("i.area")) & overlaps(F.col("bucket"), bucket_end), "left")
                  .groupBy(*keys, "slice", "bucket").agg(F.collect_set("incident_id").alias("ids")))
    found = per_bucket.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flagged"), F.count_if(F.size("ids") > 0).alias("in_incident"),
        F.size(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("caught"))
    known = spans.filter(overlaps(utc_timestamp(start), utc_timestamp(end))).groupBy("area").agg(
        F.count(F.lit(1)).alias("incidents"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (trials.select("rule_id", "area", "lookback_factor", percents).join(known, "area", "left").join(found, keys, "left")
            .select(*keys, count("flagged"), count("in_incident"), count("incidents"), count("caught")))


def alert_rule_backtest_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Replay all rules, enabled or not, over [start, end)."""
    t, actions, messages, s, e = range_inputs(spark, base, start, end)
    return alert_rule_backtest(actions, messages, t.alert_rules.collect(), t.incidents, s, e)
