"""Similarity classes against comparing all pairs of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from feedpulse.llm import jaccard
from feedpulse.llm.components import components


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(nodes, links):
    parent = {i: i for i in nodes}
    find = lambda i: i if parent[i] == i else find(parent[i])
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in nodes}


def brute_force(rows, n, percent):
    sets = [(i, shingle_set(text, n)) for i, text in rows]
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k] if x and y and 100 * len(x & y) >= percent * len(x | y)]
    return classes([i for i, _ in sets], links), {i: len(x) for i, x in sets}


def made_up_texts():
    """Groups of near copies, each a few words away from another, and texts that only share a passage."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    passage, rows = [word() for _ in range(30)], []
    for _ in range(25):
        text = [word() for _ in range(rng.randint(3, 120))] + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.choice([1, 2, 25])):
            rows.append(" ".join(text).upper() if rng.random() < 0.2 else "\n".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = word()
    rows += ["", None, " \t", "One", "one", "one two", "é\x85x", None]
    return [(i * 7 % 1009, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 3_000_000), (5, 80, 400)])
def test_same_as_comparing_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    rows = made_up_texts()
    table = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, component string")
    found = jaccard.near_duplicates(table, words, percent / 100).collect()
    expected, sizes = brute_force(rows, words, percent)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == sizes


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "e f g h"), (2, "e f g h"), (None, "e f g h"), (None, None)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (2, 1)]
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ids_with_two_texts_each_with_a_near_copy(spark):
    text = lambda i, kind, last: " ".join([f"{kind}{i}w{n}" for n in range(60)] + [last])
    rows = [(i + shift, text(i, kind, last)) for i in range(20)
            for shift, kind, last in ((0, "a", "x"), (0, "b", "x"), (100, "a", "y"), (200, "b", "y"))]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9).collect()
    assert len(found) == len(rows) and all(r["component_id"] == r["doc_id"] % 100 for r in found)


def test_tree_finds_every_connection():
    rng = np.random.default_rng(3)
    base = [rng.integers(0, 1 << 63, 60).astype(np.uint64) for _ in range(12)]
    sets = [np.unique(np.concatenate([rng.permutation(base[i % 12])[:rng.integers(50, 60)], rng.integers(0, 1 << 63, 4).astype(np.uint64)])) for i in range(300)]
    all_links = [(i, j) for i in range(300) for j in range(i) if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))]
    assert classes(range(300), jaccard.connecting_links(sets, 0.8)) == classes(range(300), all_links)


def test_words_hash_by_their_letters_alone():
    text = b"  one two\tone\ntwo three  one"
    hashes = jaccard.word_hashes(text)
    assert len(hashes) == 6 and hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    nodes = list(range(300))
    rng.shuffle(nodes)
    edges = list(zip(nodes[:150], nodes[1:151], strict=True)) + [(nodes[200], n) for n in nodes[201:260]] + [(5, 5)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = classes(nodes, edges)
    assert {r["node"]: r["component"] for r in found} == {n: expected[n] for e in edges[:-1] for n in e}
    assert len(found) == len({r["node"] for r in found})
