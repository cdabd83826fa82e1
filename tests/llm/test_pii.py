"""Pseudonyms: one-to-one within their format, linked across texts, nothing left over.

All personal data here is made up for the tests.
"""

from __future__ import annotations

import datetime
import random
import re

from pyspark.sql import functions as F

from feedpulse.llm import pii


def luhn(digits):
    numbers = [int(d) for d in reversed(re.sub(r"\D", "", digits))]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def changed(spark, texts, key="k"):
    table = spark.createDataFrame(list(enumerate(texts)), "match int, text string")
    found = pii.pseudonymise(table, key)
    assert found.columns == table.columns
    return [r["text"] for r in found.orderBy("match").collect()]


def test_formats_stay_valid(spark):
    originals = ["4111 1111 1111 1111", "5500-0000-0000-0004", "2023-02-28", "28.02.2023", "12/31/1999", "+1 (202) 555-0143",
                 "78.184.71.136", "123-45-6789", "202-555-0143"]
    found = changed(spark, originals)
    for old, new in zip(originals, found, strict=True):
        assert new != old
        if old[0] != "7":  # octets differ in length
            assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
    assert luhn(found[0]) and luhn(found[1])
    days = [datetime.datetime.strptime(t, f) for t, f in zip(found[2:5], ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"), strict=True)]
    assert days[0] == days[1]  # one day, written in two ways
    assert all(0 <= int(x) <= 255 for x in found[6].split("."))
    assert changed(spark, originals, "another key") != found


def test_equal_values_stay_linked_and_text_around_them_stays(spark):
    first, second = changed(spark, ["a 4111111111111111, b.", "Über 4111111111111111 and Jo.Doe+x@mail.example.com. jo.doe+x@MAIL.example.com"])
    card = re.search(r"\d{16}", first)[0]
    assert first == f"a {card}, b." and second.startswith(f"Über {card} and user-")
    assert len(set(re.findall(r"user-\w+@example\.org", second))) == 1 and "mail" not in second.lower()


def test_invalid_and_ordinary_numbers_stay(spark):
    texts = ["4111111111111112", "2023-02-30", "999.1.1.1", "1.2.3.4.5", "12345", "", None, "no numbers", "x" * 100_000, "1776-07-04"]
    assert changed(spark, texts) == texts


def test_cards_next_to_other_numbers(spark):
    cards = ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"]
    around = ["{} 12/25", "{} 123", "order 12 {}", "order 12345 {}", "{}-1234 7", "1 {} 20230228 99", "{} 5500 0000 0000 0004"]
    alone = changed(spark, cards)
    found = changed(spark, [form.format(card) for card in cards for form in around])
    second = changed(spark, ["5500 0000 0000 0004"])[0]
    assert found == [form.format(card).replace("5500 0000 0000 0004", second) for card in alone for form in around]
    assert not set(alone) & set(cards)


def test_other_formats_after_numbers(spark):
    others = ["2023-02-28", "12/31/1999", "78.184.71.136", "123-45-6789", "202-555-0143", "12jo@mail.example.com"]
    numbers = ["378282246310005", "12345678", "4111 1111 1111 1111"]
    alone = changed(spark, others + numbers)
    found = changed(spark, [f"{n} {o}" for n in numbers for o in others])
    assert found == [f"{n} {o}" for n in alone[len(others):] for o in alone[:len(others)]]


def test_dates_with_the_day_first(spark):
    first, same, month_first, none = changed(spark, ["31/12/1990", "1990-12-31", "12/31/1990", "31/31/1990"])
    day = datetime.datetime.strptime(same, "%Y-%m-%d")
    assert (first, month_first, none) == (day.strftime("%d/%m/%Y"), day.strftime("%m/%d/%Y"), "31/31/1990") and first != "31/12/1990"


def test_long_rows_of_numbers(spark):
    small = " ".join(str(i % 100) for i in range(30_000))
    table = changed(spark, [f"{small} 4111 1111 1111 1111"])[0]
    assert "4111 1111 1111 1111" not in table and len(table) == len(small) + 20


def test_tables_of_numbers_stay(spark):
    rng = random.Random(8)
    texts = [" ".join(str(rng.randint(100, 999)) for _ in range(40_000)), "-".join(str(rng.randint(1000, 9999)) for _ in range(40_000)),
             "\n".join(" ".join(str(rng.randint(0, 99)) for _ in range(12)) for _ in range(5000)), "9807915762804490", "1111 2222 3333 4444"]
    assert changed(spark, texts) == texts


def test_very_long_values(spark):
    host, letters, digits = "a@b" + ".c" * 100_000, "a" * 1_000_000, "7" * 1_000_000
    found = changed(spark, [f"x {host} y", letters, digits, "1." * 300_000, "+1" + " 23" * 200_000, "a@" * 300_000, "4111-" * 200_000])
    assert found[0].startswith("x user-") and found[0].endswith("@example.org y")
    assert found[1:4] == [letters, digits, "1." * 300_000]


def test_permutation_is_one_to_one(spark):
    table = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("digits"))
    found = {r[0] for r in table.select(pii.permute_digits(F.col("digits"), "k", "t")).collect()}
    assert found == {f"{i:03}" for i in range(1000)}
    dates = spark.range(72_900).select(pii._date(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string"), "k").alias("day"))
    assert dates.distinct().count() == 72_900
