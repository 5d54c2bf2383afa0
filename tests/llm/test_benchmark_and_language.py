"""Benchmark passages against brute force, and languages without samples; all texts are made up."""

import random
import re

import corpus_pipeline
from bouncebook.llm import decontamination, language

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_passages_equal_brute_force(spark):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "Ab"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {f"i{i}": words(rng.choice([1, 2, 4, 9, 10, 11, 30, 90])) for i in range(40)} | {"same": ["a"] * 14, "copy": None, "blank": []}
    items["copy"] = list(items["i3"])
    texts = {}
    for i in range(150):
        text = words(rng.randrange(60))
        for item in rng.sample(list(items.values()), 2):
            lo = rng.randrange(len(item) + 1)
            part = item[lo : lo + rng.randrange(5, 40)]
            if part and rng.random() < 0.3:
                part[rng.randrange(len(part))] = "changed"
            text += part + words(3)
        texts[i] = rng.choice([" ", ", "]).join(text)
    texts |= {200: None, 201: "", 202: "a " * 30, 203: texts[1]}
    phrases = {}
    for name, item in items.items():
        item = split(" ".join(item))
        size = min(10, len(item))
        for k in range(len(item) - size + 1 if item else 0):
            phrases.setdefault(tuple(item[k : k + size]), set()).add(name)
    expected = {}
    for i, text in texts.items():
        found, hit, w = set(), set(), split(text)
        for k in range(len(w)):
            for size in range(1, 11):
                names = phrases.get(tuple(w[k : k + size])) if k + size <= len(w) else None
                if names:
                    found |= names
                    hit.update(range(k, k + size))
        expected[i] = (len(w), len(hit), sorted(found))
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [("null", None)], "item_id string, text string")
    rows = decontamination.contamination(docs, bench).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in rows} == expected


def test_an_inserted_word_leaves_a_near_passage(spark):
    item = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(item[5:12] + ["more"] + item[12:15]) + " end"), (2, " ".join(reversed(item[::5])))], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["n_near"] > 0) for r in decontamination.contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()}
    assert found == {1: (0, True), 2: (0, False)}


def test_no_samples_name_no_language(spark):
    rows = spark.createDataFrame([(1, "some Text 5", None, None, None, None)], "id long, text string, declared string, suffix string, host string, domain string")
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert [tuple(r)[2:] for r in language.identify(rows, none).collect()] == [(None, None, 8)]
    assert corpus_pipeline.keep_known_languages(spark, none, "").collect() == []


def test_long_documents_are_not_stored_to_be_compared(spark, monkeypatch):
    longest = []
    def watched(rows, write=decontamination.stored):
        kept = write(rows)
        longest.extend(kept.selectExpr(f"max(size({name}))").first()[0] or 0 for name, kind in kept.dtypes if kind == "array<string>")
        return kept
    monkeypatch.setattr(decontamination, "stored", watched)
    item = [f"b{i}" for i in range(12)]
    text = [f"w{i}" for i in range(300)] + item
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(item + text[:300])), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([("i", " ".join(item))], "item_id string, text string")
    found = {r["doc_id"]: r["n_hit"] for r in decontamination.contamination(docs, bench).collect()}
    assert found == {1: 12, 2: 12, 3: 0}
    assert 12 <= max(longest) < 20
