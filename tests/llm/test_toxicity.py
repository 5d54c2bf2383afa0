import random

import pytest
from pyspark.sql import functions as F

from bouncebook.llm import quality, toxicity

DOCS, LABELS = "doc_id long, text string", "doc_id long, label int"
#: Made-up insults, and ways to disguise them.
INSULTS = ["blorkhead", "grumbo", "vexwit", "zulpig"]
DISGUISES = {
    "plain": lambda w: w, "dots": ".".join, "dashes": "--".join, "spaces": " ".join, "star": lambda w: f"{w[:2]}*{w[2:]}",
    "doubled": lambda w: w[:3] + w[2:], "capitals": str.upper, "broken": lambda w: f"{w[:3]} {w[3:]}",
}


@pytest.fixture(scope="module")
def texts():
    """600 made-up texts of random words, the first 150 of them with an insult."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice("aeiounrstlm") for _ in range(rng.randrange(2, 9))) for _ in range(40)]
        if i < 150:
            words[rng.randrange(40)] = INSULTS[i % 4]
        rows.append((i, " ".join(words)))
    return rows


def test_disguised_insults_are_caught_in_unseen_texts(spark, texts):
    labels = [(i, int(i < 150)) for i in range(500)]
    cases = {}
    for n, (name, disguise) in enumerate(DISGUISES.items()):
        for i in range(20):
            words = texts[500 + i][1].split()
            words[i] = disguise(INSULTS[i % 4])
            cases[1000 + 100 * n + i] = (name, " ".join(words))
    docs = spark.createDataFrame(texts + [(i, text) for i, (_, text) in cases.items()], DOCS)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, spark.createDataFrame(labels, LABELS)).collect()}
    caught = {name: sum(scores[i] >= 0.7 for i, (case, _) in cases.items() if case == name) for name in DISGUISES}
    assert min(caught.values()) >= 18, caught
    assert sum(scores[i] >= 0.7 for i in range(500, 600)) <= 3


def test_odd_texts_score_as_harmless_and_long_ones_are_read_to_the_end(spark, texts):
    long = " ".join(text for _, text in texts[500:] * 5)
    odd = [(1, None), (2, ""), (3, "?!"), (4, "a b"), (5, long + " you grumbo and vexwit"), (5, "calm"), (None, "calm")]
    train = spark.createDataFrame([(i + 10, text) for i, text in texts], DOCS)
    labels = spark.createDataFrame([(i + 10, int(i < 150)) for i in range(600)], LABELS)
    found = toxicity.score_toxicity(train.union(spark.createDataFrame(odd, DOCS)), labels).where("doc_id is null or doc_id < 10")
    scores = sorted((r["doc_id"] or 0, r["score"]) for r in found.collect())
    assert [i for i, _ in scores] == [0, 1, 2, 3, 4, 5, 5]
    assert all(score < 0.3 for _, score in scores[:-1]) and scores[-1][1] > 0.7


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_labels_of_one_class_or_none(spark, score):
    docs, none = spark.createDataFrame([(1, "some words here"), (2, None)], DOCS), spark.createDataFrame([], LABELS)
    assert [r["score"] for r in score(docs, none).collect()] == [0.5, 0.5]
    one = {r["score"] for r in score(docs, spark.createDataFrame([(1, 0)], LABELS)).collect()}
    assert len(one) == 1 and 0 <= one.pop() <= 0.5
    assert score(docs.where(F.lit(False)), none).collect() == []
