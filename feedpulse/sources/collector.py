"""Parser for the web collector's raw JSON lines.

Lines are parsed once into Spark's VARIANT type, which keeps the JSON type of
every field, so ``"uid": "42"`` (text) is told apart from ``"uid": 42`` and a
truncated line fails to parse. Everything runs in the JVM, per row, with no
Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A good ``ts`` is ISO-8601 UTC text or epoch milliseconds as text.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
EPOCH_MS = r"^\d{1,15}$"


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_collector_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed action fields, ``good`` and a ``reason`` for bad lines.

    Output: line_id, received_at, host, action_id, user_id, post_id, action,
    event_time, good, reason (NULL for good lines).
    """
    v = F.call_function("try_parse_json", F.col("line"))
    parsed = lines.select("line_id", "received_at", "host", "line", v.alias("v"))
    v = F.col("v")
    is_int = {k: _json_type(v, f"$.{k}") == "BIGINT" for k in ("id", "uid", "post")}
    act_raw = F.when(_json_type(v, "$.act") == "STRING", F.try_variant_get(v, "$.act", "string"))
    act = F.lower(F.trim(act_raw))
    ts = F.when(_json_type(v, "$.ts") == "STRING", F.try_variant_get(v, "$.ts", "string"))
    event_time = (F.when(ts.rlike(EPOCH_MS), F.timestamp_millis(ts.cast("bigint")))
                  .when(ts.rlike(ISO_UTC), F.date_trunc("millisecond", F.try_to_timestamp(ts))))
    reason = (F.when(F.trim(F.col("line")) == "", F.lit("empty"))
              .when(v.isNull() | ~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)),
                    F.lit("not_json_object"))
              .when(~F.coalesce(is_int["id"], F.lit(False)), F.lit("bad_id"))
              .when(~F.coalesce(is_int["uid"], F.lit(False)), F.lit("bad_uid"))
              .when(~F.coalesce(is_int["post"], F.lit(False)), F.lit("bad_post"))
              .when(~F.coalesce(act.isin("view", "like"), F.lit(False)), F.lit("bad_act"))
              .when(event_time.isNull(), F.lit("bad_ts")))
    return parsed.select(
        "line_id", "received_at", "host", "line",
        F.try_variant_get(v, "$.id", "bigint").alias("action_id"),
        F.try_variant_get(v, "$.uid", "bigint").alias("user_id"),
        F.try_variant_get(v, "$.post", "bigint").alias("post_id"),
        act.alias("action"), event_time.alias("event_time"),
        reason.isNull().alias("good"), reason.alias("reason"))


# DuckDB text of the same rules, used to check the parser against another engine.
COLLECTOR_PARSED_CTE = r"""
p AS (
  SELECT line_id, received_at, host, line,
         CASE
           WHEN trim(line) = '' THEN 'empty'
           WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'not_json_object'
           WHEN coalesce(json_type(line, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'bad_id'
           WHEN coalesce(json_type(line, '$.uid') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'bad_uid'
           WHEN coalesce(json_type(line, '$.post') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'bad_post'
           WHEN json_type(line, '$.act') IS DISTINCT FROM 'VARCHAR'
             OR lower(trim(json_extract_string(line, '$.act'))) NOT IN ('view', 'like') THEN 'bad_act'
           WHEN json_type(line, '$.ts') IS DISTINCT FROM 'VARCHAR'
             OR NOT (regexp_matches(json_extract_string(line, '$.ts'), '^\d{1,15}$')
                     OR regexp_matches(json_extract_string(line, '$.ts'),
                                       '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$')) THEN 'bad_ts'
         END AS reason
  FROM collector_lines
)"""
