"""Counting tokens with a cache, so that no text is ever encoded twice.

Counts are stored by two digests: one of the text, one of the tokenizer's file. A run joins the
digests of its texts to the stored counts, encodes each missing text once, however many
documents have it, and appends the new counts. Later runs, over grown tables or other
ones with the same texts, only encode what is new; with another tokenizer all counts start afresh.

Before its digest is taken, a text is normalised only so far as the count stays the same: null
counts as empty, and bytes that are no valid UTF-8 become replacement characters, as the
tokenizer would see them.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm.bpe import safe_pieces
from feedpulse.llm.tables import corpus_table
from feedpulse.session import work_dir
from feedpulse.sources.store import read_partitions

_CACHE = "digest binary, n_tokens long, tokenizer string"

#: Texts that more than one in so many documents have are joined apart; there are fewer than this many.
COMMON = 1000


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> Tokenizer:
    """The tokenizer of a file's content, built once per Python worker, with no cutting or filling of texts."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column by the content of a tokenizer file, as the library counts them.

    No begin or end tokens are added; special tokens written in a text count as one. Long texts
    are encoded in pieces, cut before white space where byte-level vocabularies have no token across.
    """

    def tokens(texts: pa.Array) -> pa.Array:
        encode = _tokenizer(tokenizer).encode
        return pa.array([sum(len(encode(piece, add_special_tokens=False)) for piece in safe_pieces(text)) for text in texts.to_pylist()], pa.int64())

    return F.arrow_udf(tokens, "long")(text)


def with_token_counts(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``documents`` with ``n_bytes`` and ``n_tokens`` of each text in place of the text itself.

    ``tokenizer`` is the content of its file. ``cache`` is the folder of stored counts; it may be
    absent at first. Two runs at once may both store a count, which changes nothing.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "token-counts")
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    digest = F.unhex(F.sha2(text, 256)).alias("_digest")

    def stored() -> DataFrame:
        counts = read_partitions(spark, cache, _CACHE).where(F.col("tokenizer") == version)
        return counts.groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))

    kept = [F.col(f"`{name}`") for name in documents.columns if name not in ("text", "n_bytes", "n_tokens")]
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    documents.select(*kept, size, digest).write.parquet(f"{path}/documents")
    rows = spark.read.parquet(f"{path}/documents")
    copies = rows.groupBy("_digest").agg(F.count("*").alias("copies"))

    if not copies.join(stored(), "_digest", "left_anti").isEmpty():
        distinct = documents.select(digest, text.alias("text")).dropDuplicates(["_digest"])
        misses = distinct.join(stored(), "_digest", "left_anti")
        (misses.select(F.col("_digest").alias("digest"), count(F.col("text"), tokenizer).alias("n_tokens"), F.lit(version).alias("tokenizer"))
         .write.mode("append").partitionBy("tokenizer").parquet(cache))

    # A text that a third of all documents have would send these to one task of the join.
    often = F.broadcast(copies.where(F.col("copies") * COMMON > rows.count()).join(stored(), "_digest").drop("copies"))
    joined = rows.join(often, "_digest").unionByName(rows.join(often, "_digest", "left_anti").join(stored(), "_digest"))
    return joined.drop("_digest")


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None, limit: int = 512) -> DataFrame:
    """Per document: bytes and tokens of its text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a tokenizer file, by default ``byte_bpe_50k.json`` of the folder
    TOKENIZER_DIR. Name a ``cache`` folder to keep the counts for later runs.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_counts(documents, content, cache or work_dir(spark, "token-cache"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
