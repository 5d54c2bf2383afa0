"""Spelling variants against a comparison of all pairs of words; the words are made up for the test."""

import random
from collections import Counter

import pytest

from bouncebook.llm.spelling import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(words):
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, n, len(near[w]), form[w], words.get(form[w]), root))
    return rows


def test_equal_to_all_pairs(spark):
    rng = random.Random(4)
    letters, words = "aabcdeéß×", Counter()
    stems = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 10))) for _ in range(60)]
    for stem in stems:
        for _ in range(12):
            word = list(stem)
            for _ in range(rng.randrange(3)):
                i = rng.randrange(len(word))
                word[i : i + rng.randrange(2)] = rng.choice(letters)
            words["".join(word)] += rng.choice([1, 5, 5, 6, 26, 130, 700])
    chain = {"chained": 3000, "chaine": 500, "chainy": 90, "chaina": 5, "hcaina": 7}
    words = Counter({**words, **chain})
    tokens = [w for w, n in words.items() for _ in range(n)]
    rng.shuffle(tokens)
    texts = [" ".join(tokens[i : i + 900]) for i in range(0, len(tokens), 900)] + [None, "", "Ab1cd É", "ÉCHAINE " * 5, "CHAINED-chained_Chained"]
    words["chained"] += 3
    words["Échaine"] += 5
    kept = {w: n for w, n in words.items() if n >= 5 and len(w) >= 6}
    found = spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {(r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()} == expected(kept)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).collect() == []


def test_forms_must_grow(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a",)], "text string"), dominance=1)
