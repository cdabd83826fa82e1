"""Typed readers for the app's raw tables.

Each table is read with an explicit schema, so a drifted file fails loudly instead
of silently changing types, and the Parquet scan only reads the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.session import prepare, small_tasks

_L, _I, _S, _D, _TS, _B = (T.LongType(), T.IntegerType(), T.StringType(),
                           T.DoubleType(), T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "feed_actions": _schema(
        ("action_id", _L), ("user_id", _L), ("post_id", _L), ("action", _S),
        ("event_time", _TS), ("received_at", _TS), ("os", _S), ("source", _S),
        ("app_version", _S)),
    "message_actions": _schema(
        ("message_id", _L), ("sender_id", _L), ("receiver_id", _L), ("sent_at", _TS),
        ("received_at", _TS), ("msg_type", _S), ("body_len", _I), ("os", _S),
        ("source", _S)),
    "app_users": _schema(
        ("user_id", _L), ("registered_at", _TS), ("gender", _S), ("age", _I),
        ("country", _S), ("city", _S), ("os", _S), ("source", _S)),
    "posts": _schema(
        ("post_id", _L), ("author_id", _L), ("created_at", _TS), ("topic", _S),
        ("text", _S)),
    "exp_assignments": _schema(
        ("user_id", _L), ("exp_id", _I), ("exp_group", _I), ("assigned_at", _TS),
        ("platform", _S)),
    "experiments": _schema(
        ("exp_id", _I), ("exp_name", _S), ("salt", _S), ("start_at", _TS),
        ("end_at", _TS), ("groups", T.ArrayType(_I)), ("weights", T.ArrayType(_D)),
        ("primary_metric", _S), ("status", _S)),
    "profile_updates": _schema(
        ("update_id", _L), ("user_id", _L), ("field", _S), ("new_value", _S),
        ("changed_at", _TS), ("loaded_at", _TS), ("origin", _S)),
    "collector_lines": _schema(
        ("line_id", _L), ("received_at", _TS), ("host", _S), ("line", _S)),
    "alert_rules": _schema(
        ("rule_id", _I), ("metric", _S), ("slice_by", _S), ("bucket_minutes", _I),
        ("detector", _S), ("lookback", _I), ("k", _D), ("enabled", _B), ("channel", _S)),
    "incidents": _schema(
        ("incident_id", _L), ("area", _S), ("started_at", _TS), ("ended_at", _TS), ("note", _S)),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    small_tasks(prepare(spark))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small table of configuration rows built from literals inside the JVM."""
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, schema.fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, base).feed_actions``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = small_tasks(prepare(spark))
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
