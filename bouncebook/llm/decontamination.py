"""Benchmark text found in a corpus through a positional index of its rare terms.

Every run of `window` words of an item is one phrase. The corpus-wide counts of all benchmark terms tell
the rarest terms of each phrase, one more than may be missing where it nearly occurs. Each posting of
those terms, shifted by the term's place in an item, is a candidate. The positions of the other terms
are intersected with the item's right there, so the long posting lists of common words never leave their documents;
only the few places that agree are stored, with the words around them, and compared. All steps are built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.llm.tables import stored

#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Terms whose postings are looked up in one scan; a larger benchmark takes more scans.
TERMS_A_SCAN = 200_000


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document is benchmark text.

    docs needs doc_id and text, items item_id and text. Words are runs of digits, letters and
    non-ASCII characters, A-Z in lower case. An item with fewer words than `window`, but not
    none, is one phrase. Returns a row per row of docs: doc_id, text_key (a hash of the text), n_words, n_hit (words inside any
    occurrence of a phrase), item_ids (sorted text ids of the items found), n_near (places that
    hold most words of a phrase close together, but not the phrase). Null texts have no words;
    items with a null id mark words but are not listed.
    """
    phrases = _phrases(items, window)
    found = phrase_matches(docs, items, phrases, window).transform(stored)
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    spans = found.where("exact").select("doc_id", "text_key", "start", "length").distinct()
    hits = (
        spans.withColumn("fresh", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), "start"))))
        .groupBy("doc_id", "text_key").agg(F.sum("fresh").alias("n_hit"))
    )
    listed = (
        found.where("exact").select("doc_id", "text_key", "phrase").distinct()
        .join(phrases.select("phrase", F.explode("item_ids").alias("item_id")), "phrase")
        .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    near = found.where("not exact").groupBy("doc_id", "text_key").agg(F.countDistinct("start").alias("n_near"))
    result = docs.select("doc_id", _text_key(), F.size(_words("text")).cast("long").alias("n_words"))
    for part in (hits, listed, near):
        part = part.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
        result = result.join(part, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left").drop("found_id", "found_key")
    return result.select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def phrase_matches(docs: DataFrame, items: DataFrame, phrases: DataFrame, window: int) -> DataFrame:
    """Places (doc_id, text_key, start, length, phrase, exact) where phrases occur in order or, with a null phrase, nearly.

    A place nearly holds a phrase if four fifths of its distinct words stand within `window` words of
    where the item has them.
    """
    terms = phrases.select(F.explode("words").alias("term")).select(F.lower("term").alias("term")).distinct()
    scans = max(-(-terms.count() // TERMS_A_SCAN), 1)
    part = F.pmod(F.xxhash64("term"), F.lit(scans))
    in_scan = lambda rows, i: F.broadcast(rows.where(part == i))
    placed = docs.where("text is not null").select("doc_id", _text_key(), F.posexplode(_words("text")).alias("at", "word")).withColumn("term", F.lower("word"))
    counts = reduce(DataFrame.union, [placed.select("term").join(in_scan(terms, i), "term").groupBy("term").count() for i in range(scans)])

    missing = F.floor(F.size(F.array_distinct("words")) / 5).cast("int")
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term")))
    keys = (
        phrases.select("phrase", missing.alias("missing"), F.explode(F.array_distinct("words")).alias("word")).withColumn("term", F.lower("word"))
        .join(counts, "term", "left").groupBy("phrase", "missing").agg(ranked.alias("ranked"))
        .select(F.explode(F.slice("ranked", 1, F.col("missing") + 1)).alias("key")).where("key.count > 0").select("key.term").distinct().transform(stored)
    )
    texts = items.select(_folded_words("text").alias("item")).where(F.size("item") > 0).distinct()
    texts = stored(texts.withColumn("length", F.least(F.size("item"), F.lit(window))).withColumn("number", F.monotonically_increasing_id()))
    distinct = F.transform(F.sequence(F.lit(1), F.size("item") - F.col("length") + 1), lambda i: F.size(F.array_distinct(F.slice("item", i, F.col("length")))))
    around = lambda words, at: F.slice(words, F.greatest(at - window + 1, F.lit(0)) + 1, at - F.greatest(at - window + 1, F.lit(0)) + window)
    places = texts.select("number", "item", F.array_min(distinct).alias("distinct"), F.posexplode("item").alias("place", "word"))
    places = places.select(F.lower("word").alias("term"), "number", "distinct", "place", around(F.col("item"), F.col("place")).alias("there")).join(keys, "term").transform(stored)
    indexed = docs.where("text is not null").select("doc_id", _text_key(), _folded_words("text").alias("words"))
    indexed = indexed.select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word")).withColumn("term", F.lower("word"))
    agree = F.size(F.array_intersect("here", "there")) * 5 >= F.col("distinct") * 4
    found = reduce(DataFrame.union, [
        indexed.join(in_scan(keys, i), "term").select("term", "doc_id", "text_key", "at", around(F.col("words"), F.col("at")).alias("here"))
        .join(in_scan(places, i), "term").where(agree).select("doc_id", "text_key", "number", "at", (F.col("at") - F.col("place")).alias("shift"), "here")
        for i in range(scans)
    ]).transform(stored)
    # "here" holds every phrase that touches its place, so no document is read or moved again.
    regions = found.withColumnRenamed("here", "nearby").withColumn("opens", F.greatest(F.col("at") - window + 1, F.lit(0))).join(texts, "number")
    first, last = F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.least("at", F.col("opens") + F.size("nearby") - F.col("length"))
    starts = regions.where(first <= last).withColumn("start", F.explode(F.sequence(first, last)))
    since = F.greatest(F.col("start") - F.col("shift") - window, F.lit(0))
    until = F.greatest(F.col("start") - F.col("shift") + F.col("length") + window, since)
    here = starts.select("doc_id", "text_key", "start", "length", F.slice("nearby", F.col("start") - F.col("opens") + 1, F.col("length")).alias("here"), F.slice("item", since + 1, until - since).alias("there"))
    close = F.size(F.array_intersect("here", "there")) * 5 >= F.size(F.array_distinct("here")) * 4
    judged = here.select("doc_id", "text_key", "start", "length", F.array_join("here", " ").alias("text"), close.alias("close")).where("close").distinct()
    exact = F.col("phrase").isNotNull()
    return judged.join(phrases.select("phrase"), F.col("text") == F.col("phrase"), "left").select("doc_id", "text_key", "start", "length", "phrase", exact.alias("exact"))


def _phrases(items: DataFrame, window: int) -> DataFrame:
    """Distinct phrases with their words and the text ids of the items that hold them."""
    runs = F.when(F.size("all") >= window, F.transform(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))), lambda i: F.slice("all", i, window))).otherwise(F.array("all"))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), _folded_words("text").alias("all")).where(F.size("all") > 0)
        .select("item_id", F.explode(runs).alias("words"))
        .groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.array_join("words", " ").alias("phrase"), "words", "item_ids")
        .transform(stored)
    )


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")


def _folded_words(text: str) -> Column:
    """The words with A-Z in lower case; other capitals stay."""
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower()), SEPARATORS), "")


def _text_key() -> Column:
    """Tells apart rows that share a doc_id but not a text."""
    return F.xxhash64("text").alias("text_key")
