"""Telling usable vectors from broken ones, and counting their components in whole steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components of more steps count as this many, so that sums of squares of 64 components fit 64 bits.
MOST_STEPS = 2 ** 27


def all_finite(vector: str) -> Column:
    """Whether an array column holds numbers only: no null, NaN or infinity, and is not null itself."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def in_steps(vector: str, per_unit: int) -> Column:
    """Every component of a finite vector in steps of 1 / ``per_unit``, rounded down: array<long>."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-MOST_STEPS), F.least(
        F.lit(MOST_STEPS), F.floor(x.cast("double") * per_unit))).cast("long"))
