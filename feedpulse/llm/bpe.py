"""Byte-level BPE: texts to token ids and back, with the ranks of a local vocabulary file.

The rank file (``.tiktoken``: base64 token, space, rank per line) is read once where the
job is planned and travels with the tasks; its size is that of a vocabulary, not of the
corpus. Null and empty texts have no tokens. Decoding gives bytes, since a cut token
sequence need not be valid UTF-8.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import corpus_table

#: How texts are split into pieces before merging; belongs to the vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Texts are encoded in pieces of about this many characters.
PIECE_CHARS = 100_000

#: No piece of the split pattern reaches from a visible character into the white space after it.
_SAFE_CUT = re.compile(r"[^\s\x1c-\x1f](?=[ \n])")


#: White space so long that the split pattern would exhaust its stack on it.
_LONG_BLANK = re.compile(rf"[^\S\x1c-\x1f]{{{PIECE_CHARS},}}")


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default ``byte_bpe_50k.tiktoken`` of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text where no token can span, each piece at least ``size`` characters but the last."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size - 1)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def token_ids(text: str, tokenizer: tiktoken.Encoding) -> list[int]:
    """The ids of a whole text of any length.

    The split pattern takes a run of white space as one piece, but leaves its last character to a word
    after it. Very long runs are encoded as this piece directly.
    """
    ids, done = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        for piece in safe_pieces(text[done:run.start()]):
            ids += tokenizer.encode_ordinary(piece)
        ids += tokenizer._encode_single_piece(text[run.start():end])
        done = end
    for piece in safe_pieces(text[done:]):
        ids += tokenizer.encode_ordinary(piece)
    return ids


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column as ``array<int>``, without special tokens; null gives an empty array."""

    def ids_of(texts: pa.Array) -> pa.Array:
        tokenizer = encoding(ranks)
        return pa.array([token_ids(value or "", tokenizer) for value in texts.to_pylist()], pa.list_(pa.int32()))

    return F.arrow_udf(ids_of, "array<int>")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The exact bytes behind a column of token ids."""

    def bytes_of(rows: pa.Array) -> pa.Array:
        tokenizer = encoding(ranks)
        return pa.array([tokenizer.decode_bytes(row or []) for row in rows.to_pylist()], pa.binary())

    return F.arrow_udf(bytes_of, "binary")(ids)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, digest of its ids and digest of the text decoded from them."""
    ranks = read_ranks()
    ids = corpus_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    decoded = ids.select("doc_id", "ids", decode(F.col("ids"), ranks).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
