"""The corpus reports' columns against plain Python, on tables with odd and repeated rows.

All texts, credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import pytest

from feedpulse.llm import bpe, decontaminate, jaccard, language, pii, quality, secrets
from test_jaccard import brute_force

DOCUMENTS = "doc_id long, text string, lang string, source string, matches string"
REPORTS = [decontaminate.contamination_report, pii.pseudonymised_documents, language.predict_languages, quality.score_documents,
           secrets.secret_report, jaccard.similarity_classes, bpe.token_digests]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture
def corpus(spark, scratch_dir):
    """Writes a folder of corpus tables; texts get the ids 0, 1, ... and the first row occurs twice."""
    def write(name: str, texts: list, benchmark=(), labels=(), langs=None) -> str:
        rows = [(i, text, langs[i] if langs else "aa", "web", "own") for i, text in enumerate(texts)]
        folder = f"{scratch_dir}/{name}"
        for table, content, schema in (("documents", rows + rows[:1], DOCUMENTS), ("benchmark", list(benchmark), "item_id long, text string"),
                                       ("labels", list(labels), "doc_id long, quality int, toxic int")):
            spark.createDataFrame(content, schema).write.parquet(f"{folder}/{table}.parquet")
        return folder
    return write


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_empty_tables(spark, corpus, report):
    assert report(spark, corpus("empty", [])).count() == 0


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_report(spark, corpus):
    rng = random.Random(5)
    some = lambda n: [rng.choice(["Red", "blue", "é", "x1", "İ"]) + rng.choice(["", "a", "B"]) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([3, 9, 10, 11, 30, 30, 4, 12])]
    items += [(20, items[4][1]), (21, None), (22, "?!"), (4, items[4][1])]
    texts = [None, "", "--"]
    for _ in range(150):
        parts = [some(rng.randint(0, 15))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(items)[1] or ""
            begin = rng.randint(0, 12)
            parts += [passage.replace("a", "A").split()[begin:begin + rng.randint(5, 30)], some(rng.randint(0, 2))]
        texts.append(rng.choice([" ", ", ", "\n"]).join(word for part in parts for word in part))
    windows = {(item, tuple(words[i:i + 10])) for item, text in items if (words := words_of(text)) for i in range(max(1, len(words) - 9))}
    found = decontaminate.contamination_report(spark, corpus("texts", texts, benchmark=items)).collect()
    assert len(found) == len(texts) + 1 and any(r["n_items"] > 1 for r in found)
    for row in found:
        words, hit, names = words_of(texts[row["doc_id"]]), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names.add(str(item))
        assert tuple(row)[1:6] == (len(words), len(hit), len(names), digest(",".join(sorted(names))), bool(hit))


def test_pseudonymised_documents(spark, corpus):
    texts = ["write to ann@mail.example on 2021-03-04", None, "", "no data, 12 34", "ann@mail.example again, 2021-03-04"]
    rows = pii.pseudonymised_documents(spark, corpus("texts", texts)).collect()
    found = {r["doc_id"]: r["text"] for r in rows}
    mail, day = re.fullmatch(r"write to (\S+@\S+) on (\d{4}-\d\d-\d\d)", found[0]).groups()
    assert len(rows) == 6 and (mail, day) != ("ann@mail.example", "2021-03-04")
    assert [found[i] for i in range(1, 5)] == [None, "", "no data, 12 34", f"{mail} again, {day}"]


def test_predicted_languages_do_not_depend_on_held_out_rows(spark, corpus):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["the", "with", "that"] if i % 2 else ["nicht", "auch", "ich"], k=20)) for i in range(200)] + [None, "", "12 !"]
    langs = ["en" if i % 2 else "de" for i in range(len(texts))]
    held_out = [crc32(str(i).encode()) % 3 == 1 for i in range(len(texts))]
    rows = language.predict_languages(spark, corpus("texts", texts, langs=langs)).collect()
    assert len(rows) == len(texts) + 1 and all(r["held_out"] == held_out[r["doc_id"]] and 0 <= r["score"] <= 1 for r in rows)
    assert all(r["lang_pred"] == (langs[r["doc_id"]] if r["doc_id"] < 200 else "und") for r in rows)
    hidden = ["other" if out else lang for out, lang in zip(held_out, langs, strict=True)]
    assert sorted(language.predict_languages(spark, corpus("hidden", texts, langs=hidden)).collect()) == sorted(rows)


def test_quality_scores_do_not_depend_on_held_out_labels(spark, corpus):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["calm", "clear", "text"] if i % 2 else ["BUY", "now", "!!!"], k=20)) for i in range(200)] + [None, ""]
    held_out = [crc32(str(i).encode()) % 5 == 0 for i in range(len(texts))]
    labels = [(i, i % 2, 0) for i in range(200)]
    rows = quality.score_documents(spark, corpus("texts", texts, labels=labels)).collect()
    assert len(rows) == len(texts) + 1 and all(r["held_out"] == held_out[r["doc_id"]] and 0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["score"] >= 0.3) for r in rows)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in rows if r["doc_id"] < 200)
    turned = [(i, 1 - good if held_out[i] else good, 0) for i, good, _ in labels]
    assert sorted(quality.score_documents(spark, corpus("turned", texts, labels=turned)).collect()) == sorted(rows)


def test_similarity_classes(spark, corpus):
    rng = random.Random(4)
    texts = [None, "", "One two", "one\ttwo", "one"]
    for _ in range(20):
        words = [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randint(3, 80))]
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "New"
    classes, sizes = brute_force(list(enumerate(texts)), 3, 90)
    found = jaccard.similarity_classes(spark, corpus("texts", texts)).collect()
    assert len(found) == len(texts) + 1
    assert all((r["n_shingles"], r["component_id"]) == (sizes[r["doc_id"]], classes[r["doc_id"]]) for r in found)


def test_token_digests(spark, corpus):
    texts = [None, "", " ", "plain words, 12 3456", "tabs\t\tand\n\n  lines", "日本語 öäü 😀", "<|endoftext|>"]
    whole = bpe.encoding(bpe.read_ranks())
    found = bpe.token_digests(spark, corpus("texts", texts)).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row["doc_id"]] or ""
        ids = whole.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(text))
