"""Benchmark passages found through suffix arrays, against comparing every window."""

from __future__ import annotations

import random
import re

from feedpulse.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    document, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(document) - size + 1):
            if tuple(document[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(document), len(hit), found


def made_up_tables():
    rng = random.Random(5)
    vocabulary = ["Über", "x1", "the", "of", "naïve", "B", "c", "ÉCLAT", "zz"]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, sentence(rng.choice([3, 9, 10, 11, 25]))) for i in range(30)]
    items += [(30, None), (31, "?!"), (32, items[4][1]), (4, items[4][1]), (33, "zz " * 14)]
    documents = []
    for i in range(120):
        text = sentence(rng.randint(0, 40))
        if i % 2:
            text += ", " + (rng.choice(items)[1] or "") + "-" + sentence(4)
        documents.append((i, text))
    return documents + [(120, None), (121, ""), (3, documents[3][1]), (122, "zz " * 40)], items


def test_same_as_comparing_every_window(spark, monkeypatch):
    documents, items = made_up_tables()
    table = spark.createDataFrame([(i, text, "own") for i, text in documents], "doc_id long, text string, item_id string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 400):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        found = decontaminate.find_passages(table, benchmark).withColumn("n_hit", decontaminate.matched_words(decontaminate.F.col("matches")))
        rows = found.collect()
        assert len(rows) == len(documents)
        for r in rows:
            n_words, n_hit, ids = brute_force(r["text"], items)
            assert (r["n_words"], r["n_hit"], {int(m["item_id"]) for m in r["matches"]}) == (n_words, n_hit, ids)
            for m in r["matches"]:
                item = next(words(text) for i, text in items if i == int(m["item_id"]))
                assert words(r["text"])[m["start"]:m["start"] + m["n_words"]] == item[m["item_start"]:m["item_start"] + m["n_words"]]


def test_clean_documents_stay_with_their_columns(spark):
    documents = spark.createDataFrame([(1, "one two three", "a"), (2, "nothing here", "b"), (3, None, "c")], "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame([(1, "Two, three")], "item_id long, text string")
    kept = decontaminate.decontaminate(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert decontaminate.decontaminate(documents, benchmark.limit(0)).count() == 3
    assert decontaminate.decontaminate(documents.limit(0), benchmark).count() == 0
