"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Texts are lower-cased; features are all sequences of one to three characters, hashed into
buckets and weighted by how few documents have them. A null text, or one without any
letter, has the language ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.linear import Row, fit, hashed_counts, logits, softmax, unit_length
from feedpulse.llm.quality import held_out_rows
from feedpulse.llm.tables import corpus_table

BUCKETS = 1 << 15

#: The classifier is fitted on at most this many texts, or one per language if these are more;
#: document frequencies cover all texts.
SAMPLE_ROWS = 6000

#: Characters are hashed at once in pieces of this length, which bounds memory for long texts.
_PIECE = 1 << 20


def ngram_counts(text: str | None) -> Row:
    """Hashed counts of the character n-grams of a text."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(points), _PIECE):
        one = points[start:start + _PIECE + 2] * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (one[2:] >> np.uint32(5))) * np.uint32(0xC2B2AE35)
        for grams in (one[:_PIECE], two[:_PIECE], three[:_PIECE]):
            total += np.bincount(grams >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found.astype(np.int32), total[found].astype(np.float32)


def tf_idf(text: str | None, idf: np.ndarray) -> Row:
    """A row of length 1: damped counts times inverse document frequency."""
    index, counts = ngram_counts(text)
    return unit_length((index, (1 + np.log(counts)) * idf[index]))


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Per bucket log((1 + documents) / (1 + documents with it)), over every row of ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)  # the last counts the documents
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen[ngram_counts(text)[0]] += 1
            seen[-1] += len(batch)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": found.astype(np.int32), "documents": seen[found]})

    rows = (texts.select("text").mapInArrow(count, "bucket int, documents long")
            .groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas())
    seen = np.zeros(BUCKETS + 1)
    seen[rows["bucket"]] = rows["documents"]
    return np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32)


class LanguageModel:
    """Languages, document frequencies and weights, small enough to travel with every task."""

    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray):
        self.languages, self.idf, self.weights = languages, idf, weights

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a text and its probability."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return "und", 0.0
        chances = softmax(logits(tf_idf(text, self.idf), self.weights))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_language(documents: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``documents`` (doc_id, text, lang); rows without text or language are left out.

    Languages and document frequencies come from all rows, weights from a fixed pseudo-random choice of
    at most ``rows``. Every language has about the same share of these, or all its texts if it has fewer.
    """
    known = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    pairs = known.select("doc_id", "lang").distinct().withColumn("place", F.xxhash64("doc_id") / 2.0 ** 64 + 0.5)  # from 0 to 1
    sizes = pairs.groupBy("lang").agg(F.count("*").alias("texts"), F.min("place").alias("first")).orderBy("lang").collect()
    languages = [row["lang"] for row in sizes]
    idf = inverse_frequencies(known)
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS + 1, 1), np.float32))
    label = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    of_language = lambda name: F.get(F.array(*(F.lit(row[name]) for row in sizes)), label)
    # A text's place times the number of texts is about its rank within the language.
    chosen = pairs.orderBy(F.col("place") > of_language("first"), F.col("place") * of_language("texts"), "doc_id", "lang").limit(
        max(rows, len(languages))).select("doc_id", "lang")
    sample = known.join(F.broadcast(chosen), ["doc_id", "lang"]).dropDuplicates(["doc_id", "lang"])
    return LanguageModel(languages, idf, fit(sample.withColumn("label", label), lambda text: tf_idf(text, idf), BUCKETS, len(languages)))


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Language and score of a text as a struct (lang, score)."""

    def detect(texts: pa.Array) -> pa.Array:
        found = [model.predict(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return F.arrow_udf(detect, "lang string, score double")(text)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from learning, its predicted language and the score."""
    documents = corpus_table(spark, folder, "documents")
    model = fit_language(documents.where("doc_id is not null").where(~held_out_rows("doc_id", 3, 1)))
    found = documents.select("doc_id", held_out_rows("doc_id", 3, 1).alias("held_out"),
                             detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
