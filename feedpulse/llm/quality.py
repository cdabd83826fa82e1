"""Text quality: logistic regression on hashed word n-grams, scored as sparse dot products.

Features are single words and pairs of neighbours. A word that repeats the one before it
counts as one special word whatever it is, so stuttering text is recognised in any language.
Null and empty texts have no features; their score is that of the bias alone.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.linear import Row, fit, hashed_counts, logits, softmax, unit_length
from feedpulse.llm.tables import corpus_table

BUCKETS = 1 << 16

#: The classifier is fitted on at most this many labelled texts.
SAMPLE_ROWS = 6000

#: Texts with a lower probability of good quality are rejected.
THRESHOLD = 0.3

_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


def word_features(text: str | None) -> Row:
    """Hashed counts of words and word pairs, as a row of length 1."""
    words = np.fromiter(map(crc32, _TOKEN.findall((text or "").encode())), np.uint32)
    words[1:][words[1:] == words[:-1]] = 1
    pairs = words[1:] * np.uint32(0x9E3779B1) + words[:-1]
    return unit_length(hashed_counts(np.concatenate([words, pairs ^ (pairs >> np.uint32(15))]), BUCKETS))


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, quality 0 or 1) and the texts they belong to.

    A fixed pseudo-random choice of at most ``rows`` labels is used, so the broadcast stays small.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .dropDuplicates(["doc_id", "label"]))
    return fit(sample, word_features, BUCKETS, 2)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability (0 to 1) that a text is of good quality."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(softmax(logits(word_features(text), weights))[1]) for text in texts.to_pylist()], pa.float64())

    return F.arrow_udf(score, "double")(text)


def held_out_rows(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept away from learning; null ids never do."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from learning, its quality score and the decision."""
    documents = corpus_table(spark, folder, "documents")
    labels = corpus_table(spark, folder, "labels").where(~held_out_rows("doc_id", 5, 0))
    scored = documents.select("doc_id", held_out_rows("doc_id", 5, 0).alias("held_out"),
                              quality_score(F.col("text"), fit_quality(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
