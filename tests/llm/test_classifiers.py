"""Quality and language classifiers: accuracy on texts they have not seen, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from feedpulse.llm import language, linear, quality

# Invented vocabularies that stand in for two languages.
WORDS = {"aa": ["thin", "the", "with", "other", "both", "that"], "bb": ["schön", "ich", "nicht", "schule", "auch", "euch"]}


def made_up(seed: int, lang: str, good: bool = True) -> str:
    rng = random.Random(seed)
    words = rng.choices(WORDS[lang], k=rng.randint(5, 80))
    return " ".join(words) if good else " ".join(word.upper() + "!!" for word in words)


def test_quality_on_unseen_texts(spark):
    rows = [(i, made_up(i, "aa" if i % 3 else "bb", i % 2 == 1), i % 2) for i in range(400)]
    odd = [(None, "x", 1), (900, None, 1), (901, "", None), (5, rows[5][1], 1)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int")
    seen = table.where("doc_id < 300 or doc_id is null or doc_id >= 900")
    weights = quality.fit_quality(seen.drop("quality").withColumn("label", F.lit("clash")), seen.drop("text"))
    scored = table.select("doc_id", "quality", quality.quality_score(F.col("text"), weights).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    unseen = [r for r in scored if r["doc_id"] is not None and 300 <= r["doc_id"] < 400]
    assert len(unseen) == 100 and all((r["score"] >= 0.5) == (r["quality"] == 1) for r in unseen)


def test_quality_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    weights = quality.fit_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert documents.select(quality.quality_score(F.col("text"), weights)).first()[0] == 0.5


def test_language_on_unseen_texts(spark):
    rows = [(i, made_up(i, "aa" if i % 3 else "bb"), "aa" if i % 3 else "bb") for i in range(300)]
    odd = [(None, "x", "aa"), (900, None, "aa"), (901, "no language", None), (902, "12 !?", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit_language(table.where("doc_id < 200 or doc_id >= 900"))
    found = {r["doc_id"]: r for r in table.select("doc_id", "lang", language.detect_language(F.col("text"), model).alias("found")).collect()}
    assert all(found[i]["found"]["lang"] == found[i]["lang"] for i in range(200, 300))
    assert found[900]["found"]["lang"] == found[902]["found"]["lang"] == "und"


def test_rare_languages_are_learned_from_large_tables(spark):
    rare = ["kaksi yksi kolme", "yksi kolme kaksi kaksi", "kolme kolme yksi", "kaksi kolme", "yksi yksi kaksi", "kolme yksi kaksi yksi"]
    rows = [(i, made_up(i, "aa" if i % 3 else "bb"), "aa" if i % 3 else "bb") for i in range(3000)]
    rows += [(5000 + i, text, "cc") for i, text in enumerate(rare)] + [(6000, "ŋŋŋ", "dd")]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=60)
    assert model.languages == ["aa", "bb", "cc", "dd"]
    assert model.predict("kolme kaksi yksi kaksi")[0] == "cc" and model.predict(made_up(9000, "aa"))[0] == "aa"


def test_document_frequencies_count_every_text_once(spark):
    texts = ["ab", "ab ab", "b", None, ""]
    idf = language.inverse_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"))
    seen = sum(np.isin(np.arange(language.BUCKETS), language.ngram_counts(t)[0]).astype(int) for t in texts)
    assert np.allclose(idf, np.log(6 / (1 + seen)))


def test_ngrams_of_long_texts_are_those_of_its_pieces(monkeypatch):
    text = made_up(1, "bb") * 3
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "_PIECE", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language.ngram_counts(text), strict=True))


def test_l1_leaves_useless_features_at_zero():
    rng = np.random.default_rng(0)
    rows = [(np.array([i % 2, 2 + rng.integers(50)], np.int32), np.ones(2, np.float32)) for i in range(600)]
    weights = linear.train_ftrl(rows, [i % 2 for i in range(600)], 52, 2, l1=2.0)
    assert weights[0, 0] > 0 > weights[1, 0] and (weights[2:52] == 0).mean() > 0.5
