"""Level shifts: dated right, not fooled by odd days, and equal to a plain computation."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean, median

import pytest

from feedpulse.plans import levels
from feedpulse.plans.anomaly import metric_series_grid_job
from table_folders import data_dir

FIRST = dt.date(2026, 2, 2)


def plain_shifts(values: list[float | None]) -> list[tuple[int, float]]:
    """(place, change) of one series, following the definition day by day."""
    g = [math.log(v / values[i - 7]) if i >= 7 and v and values[i - 7] else None for i, v in enumerate(values)]
    usual = median([x for x in g if x is not None] or [0])
    y = [None if x is None else x - usual for x in g]
    found = {}
    for day in range(7, len(values) - 6):
        week = [x for x in y[day:day + 7] if x is not None]
        if len(week) >= 5 and abs(math.exp(median(week)) - 1) >= 0.05:
            found[day] = (math.exp(median(week)) - 1, abs(mean(week)))
    best = lambda d: max((w for k, (_, w) in found.items() if abs(k - d) <= 6))
    return [(d, c) for d, (c, w) in found.items() if w == best(d) and not any(found[k][1] == w for k in found if d - 6 <= k < d)]


def shifts(spark, series: dict[str, list]) -> dict[str, list[tuple[int, float]]]:
    rows = [("none", name, "all", FIRST + dt.timedelta(days=i), v) for name, values in series.items() for i, v in enumerate(values)]
    found = levels.level_shifts(spark.createDataFrame(rows, "slice_by string, metric string, slice string, day date, value double"))
    out = {name: [] for name in series}
    for r in found.orderBy("day").collect():
        out[r["metric"]].append(((r["day"] - FIRST).days, r["change"]))
    return out


def weekly(days: int, growth: float = 1.01) -> list[float]:
    return [1000.0 * growth ** i * (1.3 if i % 7 > 4 else 1) for i in range(days)]


def test_steps_are_dated_and_odd_days_ignored(spark):
    drop = [v * (0.9 if i >= 20 else 1) for i, v in enumerate(weekly(42))]
    rise = [v * (1.5 if i >= 9 else 1) for i, v in enumerate(weekly(42))]
    outage = [0.0 if i == 17 else v for i, v in enumerate(weekly(42))]
    peak = [v * (8 if i == 30 else 1) for i, v in enumerate(weekly(42))]
    found = shifts(spark, {"drop": drop, "rise": rise, "outage": outage, "peak": peak, "short": weekly(10), "nothing": [0.0] * 30, "unknown": [None] * 30})
    assert found.pop("drop") == [(20, pytest.approx(-0.1))]
    assert found.pop("rise") == [(9, pytest.approx(0.5))]
    assert not any(found.values())


def test_equals_a_plain_computation(spark):
    rng = random.Random(3)
    series = {f"m{k}": [v * rng.uniform(0.75, 1.25) * (0.6 if i > 20 and k % 2 else 1) if rng.random() > 0.1 else rng.choice([0.0, None])
                        for i, v in enumerate(weekly(45))] for k in range(30)}
    found = shifts(spark, series)
    assert sum(map(len, found.values())) > 30
    for name, values in series.items():
        assert found[name] == [(d, pytest.approx(c)) for d, c in plain_shifts(values)]


def test_job_covers_total_and_os(spark):
    found = levels.metric_level_shifts_job(spark, data_dir()).collect()
    grid = {}
    for r in metric_series_grid_job(spark, data_dir(), bucket_minutes=1440).orderBy("bucket").collect():
        grid.setdefault(r["metric"], []).append(r["value"])
    total = {m: [(r["day"] - FIRST).days for r in sorted(found, key=lambda r: r["day"]) if r["metric"] == m and r["slice_by"] == "none"] for m in grid}
    assert total == {m: [d for d, _ in plain_shifts(values)] for m, values in grid.items()}
    assert {r["slice_by"] for r in found} <= {"none", "os"}
