"""Spelling variants of a corpus vocabulary: words that differ by one letter, through signatures of letter multisets.

One inserted, deleted or replaced letter changes at most two entries of a word's letter multiset, seen as
a binary vector. The letters are dealt into PARTS parts; vectors that differ in at most two
entries agree outside some two parts (in at most one entry: outside some one part), so hashes of all
selections of the other parts bring every such pair together in an equi-join. Words with the same
letters share one signature set. The pairs found are verified letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouncebook.llm.tables import stored

#: A run of these is a word: ASCII letters and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
PARTS = 8
#: Distinct words a task counts before it hands them on.
HELD_WORDS = 500_000


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """The frequent words of docs (column text), each with its likely intended form.

    Words are maximal runs of letters, A-Z in lower case, of at least `min_letters` letters and
    `min_count` occurrences. Two words are near if exactly one inserted, deleted or replaced
    letter turns one into the other. Returns per word: word, n (occurrences), n_near (near words), form and form_n (the
    commonest near word, by code points on ties, if it occurs at least `dominance` times as often;
    else null) and root (the last word reached by following forms; the word itself without one).
    Null and empty texts have no words.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, or forms could lead in a circle")
    words = stored(count_words(docs, min_letters).where(F.col("n") >= min_count))
    near = near_words(words)
    best = F.min(F.struct((-F.col("n_b")).alias("rank"), F.col("b").alias("word")))
    formed = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(formed, "word", "left").withColumn("strong", -F.col("best.rank") >= dominance * F.col("n"))
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("strong"), F.col("best.word")).alias("form"), F.when(F.col("strong"), -F.col("best.rank")).alias("form_n")))
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def count_words(docs: DataFrame, min_letters: int) -> DataFrame:
    """(word, n) over all texts."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.translate(LOWER) for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for rows in batches:
            for text in rows.column(0):
                counts.update(runs.findall(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b) for every word a and every word b near it, from distinct words (word, n)."""
    spelled = stored(words.select("word", "n", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")))
    part = lambda p: F.array_join(F.filter("all", lambda letter: F.pmod(F.crc32(letter), F.lit(PARTS)) == p), "")
    sets = spelled.select("letters").distinct().withColumn("all", F.split("letters", ""))
    sets = stored(sets.select("letters", F.char_length("letters").alias("size"), *[part(p).alias(f"p{p}") for p in range(PARTS)]))

    def signed(skipped: int, size) -> DataFrame:
        kept = [[f"p{p}" for p in range(PARTS) if p not in gone] for gone in combinations(range(PARTS), skipped)]
        return sets.select("letters", F.explode(F.array(*[F.xxhash64(size, F.lit(i), *names) for i, names in enumerate(kept)])).alias("signature"))

    one_replaced = signed(2, F.col("size")).alias("x").join(signed(2, F.col("size")).alias("y"), "signature").where("x.letters < y.letters")
    one_added = signed(1, F.col("size") + 1).alias("x").join(signed(1, F.col("size")).alias("y"), "signature")
    pairs = one_replaced.union(one_added).select(F.col("x.letters").alias("letters_a"), F.col("y.letters").alias("letters_b")).distinct()
    side = lambda end: spelled.select(F.col("word").alias(end), F.col("n").alias(f"n_{end}"), F.col("letters").alias(f"letters_{end}"))
    near = pairs.join(side("a"), "letters_a").join(side("b"), "letters_b").where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").transform(stored)
    return near.union(near.select("b", "n_b", "a", "n_a"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, root) to the last word; every pass doubles the steps taken."""
    while True:
        forms = stored(forms)
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(onward, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
