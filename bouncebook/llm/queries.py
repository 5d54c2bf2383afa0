"""Ready-to-run corpus jobs: each reads the tables of a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncebook.llm import credentials, decontamination, embeddings, hidden_markov, language, mixing, sharding, shingle_join, substrings
from bouncebook.llm import quality as discriminant
from bouncebook.llm import toxicity as toxic
from bouncebook.llm.labelled import held_out, training_labels


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document already has."""
    return substrings.repeat_digests(_table(spark, folder, "documents"))


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and the items found."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = _table(spark, folder, "documents")
    scored = toxic.score_toxicity(docs, training_labels(_table(spark, folder, "labels"), "toxic"))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    docs = _table(spark, folder, "documents")
    scored = discriminant.score_quality(docs, training_labels(_table(spark, folder, "labels"), "quality"))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document, with counts by kind."""
    found = credentials.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(credentials.listed(F.col("certain")), 256).alias("base_sha256"),
        credentials.listed(F.array_sort(F.array_union("certain", "linked"))).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; one of each group is kept."""
    found = embeddings.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, with repetitions, in which every language and every source within it weighs the same."""
    return mix_documents(_table(spark, folder, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix of a table of documents by domain (a source's name without its number), language and source."""
    levels = {"domain": F.regexp_extract("source", r"^[^0-9]*", 0), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+"), "")))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, its markup's declaration, its address and its host."""
    pages = _table(spark, folder, "pages")
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    body = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    rows = pages.select(
        F.col("page_id").alias("id"), body.alias("text"), F.regexp_extract("html", r"""<html[^>]*\slang=["']?([A-Za-z]+)""", 1).alias("declared"),
        F.regexp_extract(host, r"[^.]+$", 0).alias("suffix"), host.alias("host"), F.regexp_extract(host, r"[^.]+\.[^.]+$", 0).alias("domain"),
    )
    return language.identify(rows, _table(spark, folder, "documents")).select(F.col("id").alias("page_id"), "language", "probability")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a hidden Markov model learned without the held-out seventh."""
    aside = held_out(7, 2)
    scored = hidden_markov.score_texts(_table(spark, folder, "documents"), ~aside)
    return scored.select("doc_id", aside.alias("held_out"), *scored.columns[1:])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in uniformly random order over eight shards whose sizes differ by one document at most.

    The whole documents are dealt, and each is described as it arrived in its shard.
    """
    dealt = sharding.shuffle_into_shards(_table(spark, folder, "documents"), 8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
