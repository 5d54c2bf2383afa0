"""The conversation trie against a plain trie of dictionaries; all turns are made up for the test."""

import hashlib
import random

import pytest

from bouncebook.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(sequences):
    """sequences: conv_id -> list of (role, text)."""
    members, ends = {}, {}
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += own
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node], digest(node)) for node, m in members.items()
    )


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


def frame(spark, sequences):
    rows = [(c, i, role, text, "x") for c, turns in sequences.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in sequences], "conv_id long")


def test_random_conversations_equal_a_plain_trie(spark):
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "nö", ""]))
    sequences = {c: [turn() for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(3, 120)}
    path = [turn() for _ in range(37)]
    for c in range(200, 230):
        sequences[c] = path[: rng.randrange(38)] + [("user", str(rng.randrange(3)))] * rng.randrange(3)
    for c in range(300, 320):
        sequences[c] = path
    assert found(conversation_trie(*frame(spark, sequences))) == plain_trie(sequences)


@pytest.mark.parametrize("sequences", [{}, {7: []}, {7: [], 9: []}, {4: [("user", "a"), ("user", "b")]}, {4: [("user", "a")], 5: [("user", "a")], 2: [("user", "a"), ("user", "b")]}])
def test_few_conversations(spark, sequences):
    assert found(conversation_trie(*frame(spark, sequences))) == plain_trie(sequences)


def test_nulls_are_empty_and_come_first(spark):
    turns = spark.createDataFrame([(1, 5, "user", "b", ""), (1, None, None, None, ""), (2, 1, "", "", ""), (2, 2, "user", "b", ""), (None, 1, "user", "c", "")], SCHEMA)
    same = [("", ""), ("user", "b")]
    assert found(conversation_trie(turns)) == plain_trie({1: same, 2: same})
