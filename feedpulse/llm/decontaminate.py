"""Finding benchmark passages in a training corpus with suffix arrays.

Training texts are taken in shards. A shard's suffix array lists the places where a
passage could start, sorted by the words that follow; every suffix of every benchmark
item is then looked up by binary search. Hits that continue one another are joined to the
longest verbatim matches, with their places in document and item.

Texts are compared by words: A-Z are lower-cased, and a word is a run of ASCII letters,
digits and non-ASCII characters. A passage counts from ``WINDOW`` words on; an item with
fewer words counts as a whole. Null texts have no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import corpus_table
from feedpulse.session import materialize

WINDOW = 10

#: Words of training text per suffix array.
SHARD_WORDS = 2_000_000

#: Bytes of benchmark text searched in one pass; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # as UTF-8, after lower-casing

_MATCH = pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64())])
_FOUND = "n_words long, matches array<struct<item_id: string, item_start: long, start: long, n_words: long>>"


def words_of(text: str | None) -> list[bytes]:
    """The compared words of a text."""
    return _WORD.findall((text or "").encode().lower())


def _windows(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The WINDOW word numbers from each start on, as byte strings that sort like the numbers."""
    padded = np.append(ids, np.zeros(WINDOW, ids.dtype)).astype(">u4")
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts].copy().view(f"S{4 * WINDOW}").ravel()


class Passages:
    """The suffixes of a block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str, str]]):
        texts = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.item_ids = pa.array([item_id for item_id, _ in texts], pa.string())
        self.vocabulary = {word: i for i, word in enumerate(sorted({w for _, words in texts for w in words}), 1)}
        numbers, at, item, length, offset = [], [], [], [], []
        for i, (_, words) in enumerate(texts):
            size = min(WINDOW, len(words))
            count = len(words) - size + 1
            at += range(len(numbers), len(numbers) + count)
            numbers += [self.vocabulary[word] for word in words] + [0]
            item += [i] * count
            length += [size] * count
            offset += range(count)
        self.item, self.length, self.offset = (np.array(x, np.int64) for x in (item, length, offset))
        ids = np.array(numbers, np.uint32)
        self.low = _windows(ids, np.array(at, np.int64))
        high = self.low.view(">u4").reshape(-1, WINDOW).copy()
        high[np.arange(WINDOW) >= self.length[:, None]] = 0xFFFFFFFF  # a short item may be followed by anything
        self.low.view(">u4").reshape(-1, WINDOW)[np.arange(WINDOW) >= self.length[:, None]] = 0
        self.high = high.view(f"S{4 * WINDOW}").ravel()
        self.shortest = int(self.length.min(initial=WINDOW))

    def numbers(self, text: str | None) -> np.ndarray:
        """A text's words as vocabulary numbers; 0 stands for all words that no item has."""
        return np.fromiter((self.vocabulary.get(word, 0) for word in words_of(text)), np.uint32)

    def search(self, texts: list[np.ndarray]) -> pa.Array:
        """For each text its matches, found through one suffix array over all of them."""
        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        ids = np.zeros(begins[-1], np.uint32)
        for begin, text in zip(begins, texts, strict=False):
            ids[begin:begin + len(text)] = text
        # A match can only start where at least as many known words follow as the shortest passage has.
        unknown = np.flatnonzero(ids == 0)
        runs = np.diff(unknown, prepend=-1) - 1
        starts = np.flatnonzero(ids)
        starts = starts[np.repeat(runs, runs) - (starts - np.repeat(unknown - runs, runs)) >= self.shortest]
        keys = _windows(ids, starts)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = starts[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        hits = last - first
        passage = np.repeat(np.arange(len(hits)), hits)
        place = suffixes[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits - first, hits)]
        return self._joined(passage, place, begins)

    def _joined(self, passage: np.ndarray, place: np.ndarray, begins: np.ndarray) -> pa.Array:
        """Hits that go on from one another in both text and item become one match."""
        text = np.searchsorted(begins, place, "right") - 1
        item, offset, length = self.item[passage], self.offset[passage], self.length[passage]
        order = np.lexsort([place, place - offset, item, text])
        text, item, offset, place, length = (x[order] for x in (text, item, offset, place, length))
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(place) != 1) | (np.diff(offset) != 1)
        at = np.flatnonzero(new)
        sizes = np.diff(np.append(at, len(place))) + length[at] - 1
        matches = pa.StructArray.from_arrays(
            [self.item_ids.take(pa.array(item[at])), pa.array(offset[at]), pa.array((place - begins[text])[at]), pa.array(sizes)],
            fields=list(_MATCH))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[at], np.arange(len(begins))).astype(np.int32)), matches)


def _searched(text: Column, items: list[tuple[str, str]]) -> Column:
    """Number of words of each text, and its matches with ``items``."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = Passages(items)
        texts: list[np.ndarray] = []
        sizes: list[int] = []

        def flush() -> Iterator[pa.Array]:
            found = pa.StructArray.from_arrays([pa.array([len(x) for x in texts], pa.int64()), passages.search(texts)], ["n_words", "matches"])
            start = 0
            for size in sizes:
                yield found.slice(start, size)
                start += size
            texts.clear()
            sizes.clear()

        for batch in batches:
            texts += map(passages.numbers, batch.to_pylist())
            sizes.append(len(batch))
            if sum(map(len, texts)) >= SHARD_WORDS:
                yield from flush()
        yield from flush()

    return F.arrow_udf(search, _FOUND)(text)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with n_words and ``matches``: (item_id, item_start, start, n_words), in words.

    Matches name benchmark passages (item_id, text) found verbatim in ``text``. The benchmark
    is searched in blocks of bounded size. Columns of documents keep their names.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found, matches = documents, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        matches.append(f"_passages_{block}")
        found = found.withColumn(matches[-1], _searched(F.col("text"), sorted((row["item_id"] or "", row["text"]) for row in rows)))
        if blocks > 1:
            found = materialize(found, "passages")
    return found.withColumns({"n_words": F.col(f"{matches[0]}.n_words"), "matches": F.concat(*(f"{m}.matches" for m in matches))}).drop(*matches)


def matched_words(matches: Column) -> Column:
    """Number of words that lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["n_words"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(spans, start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("words")))["words"]


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    found = find_passages(documents.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.where(F.size("matches") == 0).select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items these come from."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(documents, corpus_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    report = found.select("doc_id", "n_words", matched_words(F.col("matches")).alias("n_hit"), items.alias("items"), "matches")
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"), "matches")
