"""Counted tokens against the library on whole texts, and what the cache saves."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm import token_counts

# Invented texts with odd content; the third names a special token.
TEXTS = [None, "", "one <|endoftext|> two<|endoftext|>", " ", "tabs\t\tand\n\n  lines \x1c x", "日本語のテキスト。 öäü 😀" * 50,
         "a" * 70_000, "b  \n" * 40_000, " " * 300_000 + "x", "same text", "same text", "same text"]


def whole() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_those_of_whole_texts(spark, scratch_dir):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices(["ab", " ", "  ", "\n", "\t", "'s", "7", "é", "。", "<|endoftext|>", "!"], k=40)) for _ in range(100)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, " ", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = token_counts.token_counts(spark, scratch_dir).collect()
    count = lambda text: len(whole().encode(text or "", add_special_tokens=False))
    expected = [(i, len((text or "").encode()), n := count(text), n > 512) for i, text, _ in rows]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_only_new_texts_are_encoded(spark, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    cache = f"{scratch_dir}/cache"
    table = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    run = lambda docs, version=content: [r["n_tokens"] for r in token_counts.with_token_counts(docs, version, cache).orderBy("doc_id").collect()]
    assert run(table("one", "one two", "one")) == [1, 2, 1]
    assert spark.read.parquet(cache).count() == 2
    # Counts put into the cache by hand show that stored texts are not encoded again.
    stored = spark.read.parquet(cache).withColumn("n_tokens", F.lit(70).cast("long"))
    stored.select("digest", "n_tokens", "tokenizer").write.mode("append").partitionBy("tokenizer").parquet(cache)
    assert run(table("one", "three four", "one two", None)) == [70, 2, 70, 0]
    assert spark.read.parquet(cache).count() == 6
    assert run(table("one"), content + " ") == [1]
    assert run(table()) == []
