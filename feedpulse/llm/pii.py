"""Format-preserving pseudonyms for personal data, with Spark's own functions only.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are
permuted by a keyed Feistel network among all values of their format: a pseudonym looks
like the original, equal values get equal pseudonyms in every document, and without the
key nobody can turn one back. A card number must begin as an issuer's do, be written unbroken
or in the groups it is printed in, and pass its check digit; so does its pseudonym. A date must exist. Dates with slashes have the month first, or the day where only
that gives a date. Mail addresses become keyed addresses at example.org.

Numbers that are no valid value of a format stay as they are. Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.matches import let, replace_matches
from feedpulse.llm.tables import corpus_table

_ROUNDS = 8

_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IPV4 = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
_DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)"
_PHONE = r"\+\d(?:[ .-]?\(?\d{1,4}\)?){2,6}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<!\d)\d{3}[.-]\d{3}[.-]\d{4}(?!\d)"
_SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
_OTHERS = "|".join((_MAIL, _IPV4, _DATE, _SOCIAL, _PHONE))

#: Card numbers by their issuers' first digits, unbroken or in groups as printed.
_GROUPED = [rf"(?:4\d|5[1-5]|2[2-7]|35|6\d)\d\d{_}\d{{4}}{_}\d{{4}}{_}\d{{4}}" for _ in " -"]
_CARDS = [r"(?:4\d|5[1-5]|2[2-7]|35|6\d)\d{14}", r"[46]\d{18}", r"4\d{12}",
          *(rf"3[47]\d\d{_}\d{{6}}{_}\d{{5}}|3[0689]\d\d{_}\d{{6}}{_}\d{{4}}" for _ in ("", " ", "-"))]
_CARD = rf"(?<!\d)(?:{'|'.join(_CARDS)})(?!\d)"

#: Four to twelve neighbouring groups of four digits, with cards beginning at any. Longer rows are tables of numbers.
_FOUR = rf"(?![ -](?:{_OTHERS}))[ -]\d{{4}}(?!\d)"
_FOURS = rf"(?<!\d)(?<!\b\d{{4}}[ -])\d{{4}}(?:{_FOUR}){{3,11}}(?!{_FOUR})"

#: Everything that may be personal data; formats are told apart afterwards.
PATTERN = f"{_OTHERS}|{_FOURS}|{_CARD}"

#: Dates of the 270 * 270 days from this one on (until August 2099) are permuted among themselves.
_FIRST_DAY, _DAYS = "1900-01-01", 270


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Permute pairs (left, right) below the given sizes; the halves take turns in shifting each other."""

    def shift(number: Column, value: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), size, number, value), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turn(pair: Column, number: Column) -> Column:
        first = number % 2 == 0
        return F.struct(
            F.when(first, (pair["left"] + shift(number, pair["right"], left_size)) % left_size).otherwise(pair["left"]).alias("left"),
            F.when(first, pair["right"]).otherwise((pair["right"] + shift(number, pair["left"], right_size)) % right_size).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute strings of 2 to 19 digits among those of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    power = lambda size: F.pow(F.lit(10.0), size).cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, F.length(digits)),
                   power(half), power(F.length(digits) - half), key, kind)
    return let(pair, lambda p: F.concat(F.lpad(p["left"].cast("string"), half, F.lit("0")),
                                        F.lpad(p["right"].cast("string"), F.length(digits) - half, F.lit("0"))))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; valid numbers have a multiple of 10."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _fill(layout: Column, digits: Column) -> Column:
    """Put ``digits`` in the places that digits have in ``layout``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(layout, ""), start, lambda done, c: F.struct(
        F.concat(done["text"], F.when(c.rlike(r"\d"), F.substring(digits, done["next"], F.lit(1))).otherwise(c)).alias("text"),
        (done["next"] + c.rlike(r"\d").cast("int")).alias("next")))["text"]


def _date(value: Column, key: str) -> Column:
    month_first = F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).isNotNull()
    by_form = lambda use: (F.when(value.contains("-"), use("yyyy-MM-dd")).when(value.contains("."), use("dd.MM.yyyy"))
                           .when(month_first, use("MM/dd/yyyy")).otherwise(use("dd/MM/yyyy")))
    day = F.datediff(F.try_to_timestamp(value, by_form(F.lit)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
    size = F.lit(_DAYS)
    pair = feistel(F.floor(day / _DAYS), day % _DAYS, size, size, key, "date")
    moved = let(pair, lambda p: F.date_add(F.lit(_FIRST_DAY).cast("date"), (p["left"] * _DAYS + p["right"]).cast("int")))
    text = let(moved, lambda d: by_form(lambda form: F.date_format(d, form)))
    return F.when(day.between(0, _DAYS * _DAYS - 1), text).otherwise(value)


def _ipv4(value: Column, key: str) -> Column:
    octet = lambda i: F.split(value, r"\.")[i].cast("int")
    pair = feistel(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), F.lit(65536), F.lit(65536), key, "ipv4")
    return let(pair, lambda p: F.concat_ws(".", *(x.cast("int") for side in ("left", "right")
                                                  for x in (F.floor(p[side] / 256), p[side] % 256))))


def _card(value: Column, key: str) -> Column:
    """The two digits that name the issuer stay, the last makes the number valid again, the others are permuted."""
    def renumber(digits: Column) -> Column:
        body = permute_digits(F.substring(digits, F.lit(3), F.length(digits) - 3), key, "card")
        return let(F.concat(F.substring(digits, 1, 2), body), lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    return _fill(value, let(F.regexp_replace(value, r"\D", ""), renumber))


def _cards(value: Column, key: str) -> Column:
    """A card or a few groups of four digits, with every valid card replaced."""
    anywhere = rf"(?<!\d)(?=({'|'.join(_CARDS + _GROUPED)})(?!\d))"
    found = F.array_distinct(F.regexp_extract_all(value, F.lit(anywhere), F.lit(1)))
    valid = F.filter(found, lambda x: luhn_sum(F.regexp_replace(x, r"\D", "")) % 10 == 0)
    # What overlaps a card replaced before no longer occurs.
    return F.aggregate(valid, value, lambda text, card: F.when(text.contains(card), F.regexp_replace(
        text, F.concat(F.lit(r"(?<!\d)"), card, F.lit(r"(?!\d)")), _card(card, key))).otherwise(text))


def _phone(value: Column, key: str) -> Column:
    """The digit after a plus sign, which begins the country code, stays."""
    kept = F.when(value.startswith("+"), 1).otherwise(0)
    return _fill(value, let(F.regexp_replace(value, r"\D", ""), lambda d: F.concat(
        F.substring(d, F.lit(1), kept), permute_digits(F.substring(d, kept + 1, F.length(d)), key, "phone"))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of PATTERN."""
    mail = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(f"{key}|mail|"), F.lower(value)), 256), 1, 16), F.lit("@example.org"))
    return (F.when(value.contains("@"), mail)
            .when(value.rlike(f"^(?:{_DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{_IPV4})$"), _ipv4(value, key))
            .when(value.rlike(f"^(?:{_SOCIAL})$"), _fill(value, permute_digits(F.regexp_replace(value, "-", ""), key, "social")))
            .when(value.rlike(f"^(?:{_PHONE})$"), _phone(value, key))
            .otherwise(_cards(value, key)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """The documents with all personal data in ``text`` replaced; other columns stay."""
    return documents.withColumn("text", replace_matches(F.col("text"), PATTERN, lambda value: pseudonym(value, key)))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document's id and text with pseudonyms. Use a secret key for data that leaves the house."""
    return pseudonymise(corpus_table(spark, folder, "documents").select("doc_id", "text"), key)
