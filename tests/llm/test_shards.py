"""Sharding: every record once, sizes nearly equal, slots without gaps."""

from __future__ import annotations

from collections import Counter, defaultdict

from feedpulse.llm import shards


def sharded(spark, folder, rows, count):
    spark.createDataFrame(rows, "doc_id long, text string, shard string").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return shards.shard_documents(spark, str(folder), count).collect()


def test_sizes_are_nearly_equal_even_with_one_very_common_text(spark, tmp_path):
    rows = [(i, "same text " * 9 if i % 3 == 0 else f"text {i} " * (i % 40), "x") for i in range(6000)]
    rows += [(None, None, None), (7, "", None), (7, "", None)]
    found = sharded(spark, tmp_path, rows, 6)
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    assert all(r["size"] >= 8 for r in found)
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == set(range(6))
    assert max(sizes.values()) <= 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard(spark, tmp_path):
    """Groups of up to 40 copies among 500 records a shard, some of them many times as long as others."""
    rows = [(i, f"alone {i} " * (i % 30), None) for i in range(1500)]
    rows += [(2000 + 50 * group + copy, f"group {group} " * (1 + group % 9), None) for group in range(60) for copy in range(2 + group % 39)]
    found = sharded(spark, tmp_path, rows, 5)
    texts, places, sizes = {i: text for i, text, _ in rows}, defaultdict(set), Counter()
    for r in found:
        places[texts[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(len(shards) == 1 for shards in places.values())
    assert max(sizes.values()) <= 1.02 * min(sizes.values())


def test_few_and_no_records(spark, tmp_path):
    assert [(r["doc_id"], r["slot"]) for r in sharded(spark, tmp_path, [(1, "a", None)], 4)] == [(1, 0)]
    assert sharded(spark, tmp_path, [], 4) == []
