"""Byte-level BPE: same ids as encoding whole texts, and an exact round trip."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedpulse.llm import bpe

# Invented texts with odd content.
TEXTS = [None, "", " ", "plain words, 12 3456", "tabs\t\tand\n\n  lines \x1c x", "日本語のテキスト。 öäü 😀" * 50, "a" * 70_000, "b  \n" * 40_000]


def test_ids_equal_those_of_whole_texts(spark):
    ranks = bpe.read_ranks()
    table = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    ids = table.select("id", bpe.encode(F.col("text"), ranks).alias("ids"))
    rows = {r["id"]: r for r in ids.withColumn("back", bpe.decode(F.col("ids"), ranks)).collect()}
    whole = bpe.encoding(ranks)
    for i, text in enumerate(TEXTS):
        assert rows[i]["ids"] == whole.encode_ordinary(text or "")
        assert bytes(rows[i]["back"]) == (text or "").encode()


def test_pieces_are_cut_only_where_no_token_spans():
    whole = bpe.encoding(bpe.read_ranks())
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["ab", " ", "  ", "\n", "\t", "'s", "7", "é", "。", "\x1d", " ", "!"], k=60))
        pieces = list(bpe.safe_pieces(text, 5))
        assert "".join(pieces) == text
        assert [t for p in pieces for t in whole.encode_ordinary(p)] == whole.encode_ordinary(text)


def test_very_long_white_space():
    """Runs longer than the library can split: the ids of a shorter run, with more of its inner ones."""
    tokenizer = bpe.encoding(bpe.read_ranks())
    for blank, after in ((" ", "word"), ("\t ", "1 2"), ("\n", "")):
        text = lambda times: f"one two{blank * times}{after}"
        short = text(110_000)
        assert bpe.token_ids(short, tokenizer) == tokenizer.encode_ordinary(short)
        long = bpe.token_ids(text(1_000_000), tokenizer)
        assert tokenizer.decode(long) == text(1_000_000)
        assert long[:50] == tokenizer.encode_ordinary(short)[:50] and long[-50:] == tokenizer.encode_ordinary(short)[-50:]


def test_empty_table(spark):
    table = spark.createDataFrame([], "text string")
    assert table.select(bpe.encode(F.col("text"), bpe.read_ranks())).count() == 0
