"""Experiments on the messenger: whole groups of friends get the same version.

What a user sees in a chat depends on the version of the friend who writes. If both are
assigned alone, half of all friendships cross arms and blur every effect. So friends are
grouped first, and groups are assigned.

Groups grow by merging: in each pass every group turns to the neighbour with the most
friendships, and pairs that chose each other become one, unless they would be too large
together. It ends when no two neighbouring groups fit together. Ties are broken by a hash, so
the same friendships always give the same groups, in whatever order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import safe_div
from feedpulse.functions.stats import z_quantile
from feedpulse.operators.actions import unique_messages
from feedpulse.plans.experiments import ab_assign, experiment
from feedpulse.session import materialize, work_dir
from feedpulse.sources.tables import Tables

MESSENGER_EXPERIMENT = 104


def friendships(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Pairs of known users who wrote to each other: a < b, and their messages in both directions."""
    pair = messages.where("sender_id != receiver_id").groupBy(
        F.least("sender_id", "receiver_id").alias("a"), F.greatest("sender_id", "receiver_id").alias("b")).agg(
        F.count_if(F.col("sender_id") < F.col("receiver_id")).alias("there"), F.count_if(F.col("sender_id") > F.col("receiver_id")).alias("back"))
    mutual = pair.where("there > 0 and back > 0").select("a", "b", (F.col("there") + F.col("back")).alias("messages"))
    known = users.select("user_id").distinct()
    return (mutual.join(known.withColumnRenamed("user_id", "a"), "a", "left_semi")
            .join(known.withColumnRenamed("user_id", "b"), "b", "left_semi").select("a", "b", "messages"))


def merge_pass(links: DataFrame) -> DataFrame:
    """Pairs of groups that prefer each other, as (gone, kept, size), from links (a, b, size_a, size_b, friendships)."""
    # The hash is of the pair, so both sides rank it alike, and the best link of all is always a mutual choice.
    worth = F.struct("friendships", F.xxhash64("a", "b").alias("hash"), "a", "b", (F.col("size_a") + F.col("size_b")).alias("size"))
    sides = links.select(F.explode(F.array("a", "b")).alias("chooser"), worth.alias("link"))
    choices = sides.groupBy("chooser").agg(F.max("link").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("sides"))
    return choices.where("sides = 2").select(F.col("link.b").alias("gone"), F.col("link.a").alias("kept"), "link.size")


def friend_groups(friends: DataFrame, max_size: int = 20) -> DataFrame:
    """The group of every user who has friends: user_id, group_id (its smallest user)."""
    spark, path, number = friends.sparkSession, work_dir(friends.sparkSession, "friend_groups"), 0

    def stored(table: DataFrame, name: str) -> DataFrame:
        # A written table has a known size. Size estimates of checkpoints multiply with every join, pass after pass.
        table.write.parquet(f"{path}/{name}/{number}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}/{number}")

    members = stored(friends.select(F.explode(F.array("a", "b")).alias("user_id")).distinct().withColumn("group_id", F.col("user_id")), "members")
    one = F.lit(1).cast("long")
    links = stored(friends.select("a", "b", one.alias("size_a"), one.alias("size_b"), one.alias("friendships")).where(F.lit(max_size) >= 2), "links")
    while not links.isEmpty():
        number += 1
        merged = stored(merge_pass(links), "merges")
        # Either side of a merged pair takes the pair's name and size.
        renamed = merged.select(F.explode(F.array("gone", "kept")).alias("old"), F.col("kept").alias("new"), "size")
        for side in ("a", "b"):
            moves = renamed.select(F.col("old").alias(side), F.col("new").alias("_new"), F.col("size").alias("_size"))
            links = links.join(moves, side, "left").withColumns(
                {side: F.coalesce("_new", side), f"size_{side}": F.coalesce("_size", f"size_{side}")}).drop("_new", "_size")
        ordered = F.col("a") < F.col("b")
        links = stored(
            links.where((F.col("a") != F.col("b")) & (F.col("size_a") + F.col("size_b") <= max_size))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.when(ordered, F.col("size_a")).otherwise(F.col("size_b")).alias("size_a"),
                    F.when(ordered, F.col("size_b")).otherwise(F.col("size_a")).alias("size_b"), "friendships")
            .groupBy("a", "b", "size_a", "size_b").agg(F.sum("friendships").alias("friendships")), "links")
        moves = merged.select(F.col("gone").alias("group_id"), "kept")
        members = stored(members.join(moves, "group_id", "left").select("user_id", F.coalesce("kept", "group_id").alias("group_id")), "members")
    return members


def ab_friend_group_split(users: DataFrame, friends: DataFrame, exp, max_size: int = 20) -> DataFrame:
    """Every user's group, its size, and the arm of the experiment ``exp`` that the group gets."""
    grouped = users.select("user_id").distinct().join(friend_groups(friends, max_size), "user_id", "left").select(
        "user_id", F.coalesce("group_id", "user_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    arms = ab_assign(sizes.withColumnRenamed("group_id", "user_id"), exp["exp_id"], exp["salt"], list(exp["groups"]), list(exp["weights"]))
    groups = sizes.join(arms.select(F.col("user_id").alias("group_id"), "arm"), "group_id")
    return grouped.join(groups, "group_id").select("user_id", "group_id", "group_size", "arm")


def crossing_share(split: DataFrame, friends: DataFrame) -> DataFrame:
    """One row: messages between friends, and the share of them that cross arms."""
    arm = split.select("user_id", "arm")
    sides = friends.join(arm.toDF("a", "arm_a"), "a").join(arm.toDF("b", "arm_b"), "b")
    crossing = F.sum(F.when(F.col("arm_a") != F.col("arm_b"), F.col("messages")).otherwise(0))
    return sides.agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("friend_messages"), safe_div(crossing, F.sum("messages")).alias("crossing_share"))


def group_aa_check(split: DataFrame, values: DataFrame, splits: int = 200, alpha: float = 0.05) -> DataFrame:
    """A/A check with groups as units: one row with the share of ``splits`` that reject.

    ``values`` has user_id and value; users without one count as 0. Friends behave alike, so
    users are no independent observations. Each half's mean per user is a ratio of group
    sums, and its variance comes from the groups.
    """
    groups = split.join(values, "user_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("v"))
    repeated = groups.select("group_id", "n", "v", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split"))
    half = F.pmod(F.xxhash64("group_id", "split"), F.lit(2))
    m = repeated.groupBy("split", half.alias("half")).agg(
        F.count(F.lit(1)).alias("groups"), (F.sum("v") / F.sum("n")).alias("mean"), F.avg("n").alias("size"),
        F.var_samp("v").alias("vv"), F.var_samp("n").alias("vn"), F.covar_samp("v", "n").alias("cvn"))
    variance = (F.col("vv") - 2 * F.col("mean") * F.col("cvn") + F.col("mean") ** 2 * F.col("vn")) / (F.col("groups") * F.col("size") ** 2)
    signed = F.when(F.col("half") == 1, F.col("mean")).otherwise(-F.col("mean"))
    tests = m.groupBy("split").agg(F.sum(signed).alias("diff"), F.sum(variance).alias("variance"), F.min("groups").alias("least"), F.count(F.lit(1)).alias("halves"))
    usable = tests.where("halves = 2 and least >= 2 and variance > 0")
    rejected = F.abs(F.col("diff")) > z_quantile(1 - alpha / 2) * F.sqrt("variance")
    return usable.agg(F.count(F.lit(1)).alias("splits"), safe_div(F.count_if(rejected), F.count(F.lit(1))).alias("rejected_share"))


def ab_friend_group_split_job(spark: SparkSession, base: str, exp_id: int = MESSENGER_EXPERIMENT, max_size: int = 20, out: str | None = None) -> DataFrame:
    """Assign all users, and store the split in ``out``, beside the share of crossing messages and an A/A check on messages sent."""
    t = Tables(spark, base)
    out = out or work_dir(spark, "ab_friend_group_split")
    messages = unique_messages(t.message_actions, ["sender_id", "receiver_id"])
    friends = materialize(friendships(t.app_users, messages), "friendships")
    ab_friend_group_split(t.app_users, friends, experiment(t.experiments, exp_id), max_size).write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    sent = messages.groupBy(F.col("sender_id").alias("user_id")).agg(F.count(F.lit(1)).alias("value"))
    for name, report in (("crossing", crossing_share(split, friends)), ("aa_check", group_aa_check(split, sent))):
        report.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    return split
