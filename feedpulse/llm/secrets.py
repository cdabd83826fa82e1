"""Credentials in texts: known forms, and strings too random to be words.

Three known forms are found by pattern: values assigned to a password, secret, token or key;
access key ids; long hexadecimal strings. Beyond them, candidate strings are scanned with a
sliding window whose Shannon entropy is kept up to date by counting the character that
enters and the one that leaves. The limit depends on the characters inside each window,
and strings on the allow-list are never reported. Only Spark's own functions are used.

Spans are (kind, start, end) in characters, the end not included. Null texts have none.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.matches import let, match_places
from feedpulse.llm.tables import corpus_table

_ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

#: Known forms: pattern, group that must be long enough, characters it needs.
KNOWN = {"assign": (_ASSIGN, 2, 8), "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32)}

CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20

#: Bits per character from which on a window counts as random, by what it consists of. About 99 of 100
#: windows of evenly drawn characters reach them. "cases" stands for letters of both cases.
LIMITS = {"digits": 2.5, "hex": 2.85, "letters": 3.2, "letters, digits": 3.4, "cases": 3.55, "cases, digits": 3.65}

#: The limit of windows that look like words or names; it only holds in candidates with letters and digits.
WORDS_LIMIT = 3.9

#: Usual pairs of letters in English, German, French and Spanish; so many in a window make it look like words.
PAIRS = ("th he in er an re nd on en at ou ed ha to or it is hi es ng te ti ar st se le al me ea ne ll ra ve de ri ro io li ic la "
         "co ma ce ch ei ie ge be un au sc ht si di us ss ta el em om qu ue ur os as nt ns ec tr et ai il no ad ac ca do so su po "
         "pe pa wa wh am im ig ho ut ol op lo sh fa af da na ft mi ck").split()
WORD_PAIRS = 7

#: What is counted in a window, each in a byte of one number.
_COUNTED = {"digit": "[0-9]", "lower": "[a-z]", "upper": "[A-Z]", "beyond_hex": "[g-zG-Z]", "sign": "[^0-9A-Za-z]"}

#: Harmless strings that look random: UUIDs, paths, runs of the alphabet, documented examples.
ALLOWED = ("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", "^/?(?:[A-Za-z_-]++/)++[a-z0-9_-]*$",
           "(?i:abcdefgh|0123456789|example)")


def _contents(chars: Column) -> Column:
    """Per character what it adds to the counts of a window; the highest byte counts usual pairs that end with it."""
    weights = F.array(*(F.lit(sum(256 ** i for i, form in enumerate(_COUNTED.values()) if re.match(form, chr(code)))).cast("long")
                        for code in range(128)))
    pair = lambda c, i: F.lower(F.concat(F.when(i > 0, F.get(chars, i - 1)).otherwise(""), c)).isin(PAIRS)
    return let(weights, lambda table: F.transform(chars, lambda c, i: F.get(table, F.ascii(c)) + pair(c, i).cast("long") * 256 ** len(_COUNTED)))


def window_limit(contents: Column, mixed: Column) -> Column:
    """The limit for a window with these counts, in a candidate with (``mixed``) or without both letters and digits."""
    count = lambda i: F.shiftright(contents, 8 * i).bitwiseAND(F.lit(255))
    digit, lower, upper, beyond_hex, sign = (count(i) > 0 for i in range(len(_COUNTED)))
    words = F.when(mixed, WORDS_LIMIT).otherwise(float("inf"))
    return (F.when(sign & ~(lower & upper), words)
            .when(~lower & ~upper, LIMITS["digits"])
            .when(~beyond_hex & ~sign, LIMITS["hex"])
            .when(count(len(_COUNTED)) >= WORD_PAIRS, words)
            .when(lower & upper, F.when(digit, LIMITS["cases, digits"]).otherwise(LIMITS["cases"]))
            .otherwise(F.when(digit, LIMITS["letters, digits"]).otherwise(LIMITS["letters"])))


def random_part(value: Column) -> Column:
    """First and last character (from 0) of the windows of an ASCII string that reach their limit, else nulls."""
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    term = F.array(F.lit(0.0), *(F.lit(c * math.log2(c)) for c in range(1, WINDOW + 1)))  # c * log2(c)

    # Counts of eight characters share a number, a byte each, so a step changes 16 numbers and not 128.
    place = lambda code: code.bitwiseAND(F.lit(7)) * 8
    in_window = lambda counts, code: F.call_function("shiftright", F.get(counts, F.shiftright(code, 3)), place(code)).bitwiseAND(F.lit(255)).cast("int")
    one = lambda code, k: F.when(k == F.shiftright(code, 3), F.call_function("shiftleft", F.lit(1).cast("long"), place(code))).otherwise(0)

    def step(codes: Column, terms: Column, contents: Column, mixed: Column):
        def move(state: Column, i: Column) -> Column:
            new, old = codes[i], F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(-1)
            had, left = in_window(state["counts"], new) - (new == old).cast("int"), in_window(state["counts"], old)
            total = (state["total"] + F.when(old >= 0, terms[left - 1] - terms[left]).otherwise(0.0) + terms[had + 1] - terms[had])
            counts = F.transform(state["counts"], lambda n, k: n + one(new, k) - one(old, k))
            held = state["held"] + contents[i] - F.when(i >= WINDOW, F.get(contents, i - WINDOW)).otherwise(0)
            reached = lambda t: (i >= WINDOW - 1) & (math.log2(WINDOW) - t / WINDOW >= window_limit(held, mixed) - 1e-9)
            return let(total, lambda t: let(reached(t), lambda high: F.struct(
                counts.alias("counts"), t.alias("total"), held.alias("held"),
                F.when(state["first"].isNull() & high, i - WINDOW + 1).otherwise(state["first"]).alias("first"),
                F.when(high, i).otherwise(state["last"]).alias("last"))))
        return move

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), 16).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("held"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return let(term, lambda terms: let(mixed, lambda both: let(F.split(value, ""), lambda chars: let(_contents(chars), lambda contents: let(
        F.transform(chars, F.ascii), lambda codes: F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), start, step(codes, terms, contents, both)))))))


def _span(kind: str, start: Column, end: Column) -> Column:
    order = [*KNOWN, "random"].index(kind)
    return F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"))


def known_spans(text: Column, kind: str) -> Column:
    """Spans of one known form; matches are leftmost and do not overlap within the form."""
    pattern, group, least = KNOWN[kind]
    long_enough = lambda x: F.length(F.regexp_extract(x["match"], pattern, group)) >= least
    # A run shorter than asked for can be passed over at once where the whole match must be long.
    search = pattern if group else f"{pattern[:-1]}{{{least - (4 if kind == 'access' else 0)},}}"
    return F.transform(F.filter(match_places(text, search), long_enough),
                       lambda x: _span(kind, x["start"], x["start"] + F.length(x["match"])))


def random_spans(text: Column) -> Column:
    """Spans of candidate strings that hold at least one random window."""
    allowed = lambda value: F.lit(False) if not ALLOWED else F.lit(False) | value.rlike("|".join(ALLOWED))
    candidates = F.filter(match_places(text, CANDIDATE), lambda x: ~allowed(x["match"]))
    parts = F.transform(candidates, lambda x: let(random_part(x["match"]), lambda part: _span(
        "random", x["start"] + part["first"], x["start"] + part["last"] + 1)))
    return F.filter(parts, lambda span: span["start"].isNotNull())


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with one array of spans per form: assign, access, hex and random."""
    text = F.coalesce("text", F.lit(""))
    return documents.withColumns({**{kind: known_spans(text, kind) for kind in KNOWN}, "random": random_spans(text)})


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of each known form, a digest of their places, and all spans."""
    found = find_secrets(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda *kinds: F.array_join(F.transform(F.array_sort(F.concat(*kinds)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KNOWN),
                        F.sha2(listed(*KNOWN), 256).alias("base_sha256"), listed(*KNOWN, "random").alias("spans"))
