"""Working on every match of a pattern with Spark's own functions.

A text is taken apart into the gaps between matches and the matches themselves, so that
each match can be changed or located, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, inside or outside other lambdas."""
    return F.transform(F.array(value), body)[0]


def pieces(text: Column, pattern: str) -> Column:
    """Array of (gap, match): the text before each match, then the match; the last match is null."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def replace_matches(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """The text with every match replaced by ``change(match)``."""
    changed = F.array_join(F.transform(pieces(text, pattern), lambda x: F.concat(
        x["gap"], F.when(x["match"].isNull(), "").otherwise(change(x["match"])))), "")
    return F.when(text.rlike(pattern), changed).otherwise(text)


def match_places(text: Column, pattern: str) -> Column:
    """Array of (start, match) in characters, from 0."""
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, match: string>>)").alias("found"))
    placed = F.aggregate(pieces(text, pattern), nothing, lambda done, x: F.struct(
        (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
        F.when(x["match"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(F.struct(
            (done["at"] + F.length(x["gap"])).alias("start"), x["match"].alias("match"))))).alias("found")))["found"]
    return F.when(text.rlike(pattern), placed).otherwise(nothing["found"])
