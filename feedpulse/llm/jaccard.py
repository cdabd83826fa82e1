"""Documents that share most of their word n-grams, joined with signature trees.

The texts' distinct word n-grams (shingles) form sets; equal sets are compared once. Three
steps find links that connect all sets whose Jaccard similarity reaches a threshold:

1. Sets that may be similar are brought together. Each set has keys of minimum hashes, and
   similar sets share one: at a similarity of 0.9 (0.8) a pair shares no key with a probability
   below 1e-12 (1e-9); pairs above the threshold are still likelier to meet.
2. Every set is compared with one set of each of its keys, the key's centre. That connects most
   of a group of near copies, however large, with one comparison each.
3. Keys whose sets are not all connected yet are searched with signature trees. A tree holds, per
   node, an OR-combined bitmap of its sets' shingles and the range of their sizes. Two nodes are
   traversed together, and pairs that cannot overlap enough are left out, as are those whose
   sets are connected already.

Texts that merely share a template meet only under the keys they share, and only sets found
similar are connected. Large keys are cut into blocks by hash, so that a task holds two blocks of
bounded size. Texts with fewer words than a shingle count as one shingle; null texts, and texts
without words, have no shingles and are linked with nothing. A text without an id is only linked
with texts of the same set.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.components import components
from feedpulse.llm.tables import corpus_table
from feedpulse.session import materialize

#: Shingles in one block of a key's sets, about; a task holds two blocks.
BLOCK_SHINGLES = 3_000_000

#: Bits of a node's bitmap.
_BITS = 4096

_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of a lower-cased text, from its letters and their places."""
    letters = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    begun = np.zeros(len(letters), np.int64)
    begun[starts] = starts
    place = np.arange(len(letters)) - np.maximum.accumulate(begun)
    terms = _mixed((place.astype(np.uint64) << np.uint64(8)) + letters + np.uint64(1))
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64))
    return _mixed(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64) * _ODD)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles of so many words."""
    hashes = word_hashes((text or "").encode().lower())
    size = min(words, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    joined = np.full(count, size, np.uint64)
    for i in range(size):
        joined = _mixed(joined * _ODD + hashes[i:i + count])
    return np.unique(joined)


@cache
def _bands(threshold: float) -> tuple[int, int]:
    """Minimum hashes per key, and keys: as few as leave a pair at the threshold out once in 1e12 or 1e9 times."""
    rows, miss = (4, 1e-12) if threshold >= 0.9 else (3, 1e-9)
    return rows, int(np.ceil(np.log(miss) / np.log(1 - threshold ** rows)))


def band_keys(tokens: np.ndarray, threshold: float) -> np.ndarray:
    """Keys of which two similar sets share at least one."""
    rows, bands = _bands(threshold)
    seeds = _mixed(np.arange(1, rows * bands + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(tokens), 512):
        part = tokens[start:start + 512, None] * seeds
        least = np.minimum(least, (part ^ (part >> np.uint64(29))).min(axis=0))
    keys = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(rows, bands):
        keys = _mixed(keys * _ODD + row)
    return keys


def _set_key(tokens: np.ndarray) -> int:
    """Names a set: equal for equal sets only."""
    return int(_mixed(np.array([(_mixed(tokens) * _ODD).sum(dtype=np.uint64) ^ np.uint64(len(tokens))]))[0].view(np.int64))


def set_summary(text: Column, words: int, threshold: float) -> Column:
    """Struct of a text's number of shingles, the name of their set (null without any) and its band keys."""

    def summarise(texts: pa.Array) -> pa.Array:
        sets = [shingles(text, words) for text in texts.to_pylist()]
        keys = [band_keys(tokens, threshold).view(np.int64) if len(tokens) else np.empty(0, np.int64) for tokens in sets]
        return pa.StructArray.from_arrays(
            [pa.array([len(tokens) for tokens in sets], pa.int64()), pa.array([_set_key(t) if len(t) else None for t in sets], pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], ["n", "set", "keys"])

    return F.arrow_udf(summarise, "n long, set long, keys array<long>")(text)


class SignatureTree:
    """Sets in leaf order, and per level the bitmaps and size ranges of groups of ``FAN`` nodes below."""

    FAN = 8

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        bits = np.zeros((len(sets), _BITS // 8), np.uint8)
        for row, tokens in zip(bits, sets, strict=True):
            used = np.zeros(_BITS, bool)
            used[(tokens % np.uint64(_BITS)).astype(np.int64)] = True
            row[:] = np.packbits(used)
        bitmaps = bits.view(np.uint64)
        extra = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)  # shingles that share a bit with another
        self.levels = [(bitmaps, sizes, sizes, extra)]
        while len(self.levels[-1][1]) > 1:
            bitmaps, low, high, extra = self.levels[-1]
            at = np.arange(0, len(low), self.FAN)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All nodes one level below ``nodes``, and which of them each belongs to."""
        below = (nodes[:, None] * self.FAN + np.arange(self.FAN)).ravel()
        owner = np.repeat(np.arange(len(nodes)), self.FAN)
        there = below < len(self.levels[level - 1][1])
        return below[there], owner[there]


def possible(tree: SignatureTree, level: int, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sets below node a and sets below node b can be similar enough, by sizes and greatest overlap."""
    bitmaps, low, high, extra = tree.levels[level]
    fits = (high[a] >= threshold * low[b] - 1e-6) & (high[b] >= threshold * low[a] - 1e-6)
    at = np.flatnonzero(fits)
    common = np.bitwise_count(bitmaps[a[at]] & bitmaps[b[at]]).sum(axis=1, dtype=np.int64) + np.minimum(extra[a[at]], extra[b[at]])
    fits[at] = common >= threshold / (1 + threshold) * (low[a[at]] + low[b[at]]) - 1e-6
    return fits


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= round(threshold * 100) * (len(a) + len(b) - common)


def connecting_links(sets: list[np.ndarray], threshold: float, groups: list[int] | None = None) -> list[tuple[int, int]]:
    """Links between similar sets that connect all sets which any links connect.

    Sets of the same one of ``groups`` count as connected from the start.
    """
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: (sets[i][:3].tolist(), len(sets[i])))  # similar sets come close together
    sets = [sets[i] for i in order]
    group, links = np.unique([groups[i] for i in order] if groups else order, return_inverse=True)[1], []

    def compare(a: int, b: int) -> None:
        if group[a] == group[b]:
            return
        if similar(sets[a], sets[b], threshold):
            links.append((order[a], order[b]))
            group[group == group[b]] = group[a]

    for i in range(1, len(sets)):  # neighbours first: most of a group of copies is connected before the traversal
        compare(i - 1, i)
    tree = SignatureTree(sets)
    top = len(tree.levels) - 1
    todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 4096:
            todo += [(level, a[i:i + 4096], b[i:i + 4096]) for i in range(0, len(a), 4096)]
            continue
        if level == 0:
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                compare(x, y)
            continue
        # Pairs of children, each once.
        left, owner = tree.children(level, a)
        right, of = tree.children(level, b[owner])
        left = left[of]
        once = left <= right if level > 1 else left < right
        left, right = left[once], right[once]
        width = SignatureTree.FAN ** (level - 1)
        at = np.arange(0, len(sets), width)
        low, high = np.minimum.reduceat(group, at), np.maximum.reduceat(group, at)
        apart = ~((low[left] == high[left]) & (low[right] == high[right]) & (low[left] == low[right]))
        left, right = left[apart], right[apart]
        fits = possible(tree, level - 1, left, right, threshold)
        if fits.any():
            todo.append((level - 1, left[fits], right[fits]))
    return links


def _named_sets(rows: pa.Table, words: int) -> dict[int, np.ndarray]:
    """The sets of rows (set, text) by name. An id may have several texts, so each set comes with all of them."""
    found: dict[int, np.ndarray] = {}
    for name, text in zip(rows["set"].to_pylist(), rows["text"].to_pylist(), strict=True):
        if name not in found and _set_key(tokens := shingles(text, words)) == name:
            found[name] = tokens
    return found


def _links(pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def links_to_centres(documents: DataFrame, stars: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (a, b) of sets that are similar to their centre; ``stars`` has set, centre, doc_id, n, centres included."""
    parts = stars.groupBy("centre").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = stars.join(parts, "centre").select(
        "doc_id", "set", "centre", F.explode(F.when(F.col("set") == F.col("centre"), everywhere).otherwise(F.array(own))).alias("part"))

    def compare(rows: pa.Table) -> pa.Table:
        sets, centre = _named_sets(rows, words), rows["centre"][0].as_py()
        return _links([(name, centre) for name, tokens in sets.items() if name != centre and similar(tokens, sets[centre], threshold)])

    return documents.select("doc_id", "text").join(placed, "doc_id").groupBy("centre", "part").applyInArrow(compare, "a long, b long")


def links_within_keys(documents: DataFrame, members: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (a, b) that connect the similar sets of every key; ``members`` has key, set, group, doc_id, n.

    Left out are keys whose sets are all of one group, keys of two sets, which were compared when one was
    the other's centre, and all but one of the keys with the same sets.
    """
    keys = members.groupBy("key").agg(
        F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set")).alias("which"), F.min("group").alias("least"), F.max("group").alias("most"),
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")).where("sets > 2 and least != most")
    once = keys.groupBy("sets", "which").agg(F.min(F.struct("key", "blocks")).alias("first")).select("first.*")
    own, other = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(once, "key").select("doc_id", "set", "group", "key", own.alias("own"), other.alias("other")).select(
        "doc_id", "set", "group", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(rows: pa.Table) -> pa.Table:
        sets, groups = _named_sets(rows, words), dict(zip(rows["set"].to_pylist(), rows["group"].to_pylist(), strict=True))
        names = list(sets)
        return _links([(names[a], names[b]) for a, b in connecting_links(list(sets.values()), threshold, [groups[name] for name in names])])

    return documents.select("doc_id", "text").join(placed, "doc_id").groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def similar_sets(documents: DataFrame, summary: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (a, b) between names of similar sets; they connect whatever all links would connect.

    ``documents`` has doc_id and text, ``summary`` a row per document with set, n, keys.
    """
    sets = (summary.where("set is not null and doc_id is not null").groupBy("set")
            .agg(F.min(F.struct("doc_id", "n", "keys")).alias("first")).select("set", "first.*"))
    members = sets.select("set", F.explode("keys").alias("key"))
    centres = members.groupBy("key").agg(F.min("set").alias("centre"), F.count("*").alias("sets")).where("sets > 1")
    ties = members.join(centres, "key").select("set", "centre").distinct()
    stars = materialize(ties.join(sets.select("set", "doc_id", "n"), "set"), "stars")
    direct = materialize(links_to_centres(documents, stars, words, threshold), "links")
    groups = components(direct).select(F.col("node").alias("set"), F.col("component").alias("group"))
    met = sets.join(stars.select("set").distinct(), "set").join(groups, "set", "left").select(
        "set", F.coalesce("group", "set").alias("group"), "doc_id", "n", F.explode("keys").alias("key"))
    return direct.union(links_within_keys(documents, met, words, threshold))


def near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents are linked from a Jaccard similarity of ``threshold`` on; component_id is the
    smallest doc_id that links lead to.
    """
    summary = materialize(documents.select("doc_id", set_summary(F.col("text"), words, threshold).alias("s")).select("doc_id", "s.*"), "sets")
    joined = components(similar_sets(documents, summary, words, threshold))
    sets = summary.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("least")).join(
        joined.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    named = sets.join(least, "component").select("set", "component_id")
    return summary.join(named, "set", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 90% of their three-word shingles."""
    return near_duplicates(corpus_table(spark, folder, "documents"), words=3, threshold=0.9)
