"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds the other
tables it needs (labels, benchmark). All stages but the last keep the columns of documents.
Null texts pass every stage that judges texts by their content only if nothing speaks
against them, and have no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import bpe, decontaminate, jaccard, pii, quality
from feedpulse.llm.tables import corpus_table, short_batches
from feedpulse.session import prepare, work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = quality.fit_quality(docs, corpus_table(spark, folder, "labels"))
    return docs.where(quality.quality_score(F.col("text"), weights) >= quality.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Repeated rows stay once. Rows without an id stay, as nothing can name them.
    """
    short_batches(prepare(spark))
    found = jaccard.near_duplicates(docs.select("doc_id", "text"), words=5, threshold=0.8)
    kept = found.where("doc_id = component_id").select("doc_id").distinct().withColumn("_kept", F.lit(True))
    return docs.join(kept, "doc_id", "left").where("doc_id is null or _kept").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.decontaminate(docs, corpus_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    changed = pii.pseudonymise(docs, key="corpus")
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, tokens."""
    short_batches(prepare(spark))
    return docs.select("doc_id", bpe.encode(F.col("text"), bpe.read_ranks()).alias("tokens")).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("PII", hide_personal_data),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored for the next."""
    docs = corpus_table(spark, folder, "documents")
    path = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        if number:
            docs.write.parquet(f"{path}/{number}")
            docs = spark.read.parquet(f"{path}/{number}")
        docs = stage(spark, docs, folder)
    return docs
