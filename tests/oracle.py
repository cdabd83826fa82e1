"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("incidents", "feed_actions", "message_actions", "app_users", "posts", "exp_assignments",
          "experiments", "profile_updates", "collector_lines", "alert_rules")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        else:
            out[c] = s.astype(object).map(lambda v: None if _missing(v) else v)
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype(str).where(out[c].notna(), None)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None else
                                (str(v) if not isinstance(v, (int, float)) else v))
    return out


def _missing(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Equal as multisets of rows, floats to a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _norm(actual), _norm(expected)
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])
            and not pd.api.types.is_float_dtype(e[c])]
    keys = keys or list(a.columns)
    a = a.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            xn = _missing(x)
            yn = _missing(y)
            if xn or yn:
                assert xn and yn, (c, i, x, y, a.iloc[i].to_dict())
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (c, i, x, y, a.iloc[i].to_dict())
            else:
                assert x == y or str(x) == str(y), (c, i, x, y, a.iloc[i].to_dict())


def check(spark_df, sql: str, base: str, rel: float = 1e-6) -> int:
    actual = spark_df.toPandas()
    expected = duck(base).execute(sql).df()
    assert_same(actual, expected, rel)
    return len(actual)
