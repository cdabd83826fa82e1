"""The corpus pipeline on a few made-up documents: each stage's decisions take effect, clean texts stay."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run

from feedpulse.llm import bpe


def tables(spark, folder):
    rng = random.Random(6)
    text = lambda n=80: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    rows = [(i, text(), "en", "s", 1) for i in range(60)] + [(i, text().upper().replace(" ", "!! "), "en", "s", 1) for i in range(60, 90)]
    leaked = text(20)
    rows += [(100, rows[3][1] + " end", "en", "s", 1), (101, f"{text()} {leaked} {text()}", "en", "s", 1),
             (102, f"{text()} 4111111111111111", "en", "s", 1), (103, None, None, None, None), rows[5]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    folder = tables(spark, tmp_path)
    found = {r["doc_id"]: r for r in run(spark, folder).collect()}
    assert set(found) - {103} == set(range(60)) | {102}
    decoded = bpe.encoding(bpe.read_ranks()).decode(found[102]["tokens"])
    assert "4111111111111111" not in decoded and len(found[102]["tokens"]) == found[102]["n_tokens"]


def test_stages_keep_the_columns_and_take_empty_tables(spark, tmp_path):
    folder = tables(spark, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns and result.count() == 0
    assert STAGES[-1][1](spark, docs, folder).count() == 0
