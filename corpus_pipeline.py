"""Corpus preparation: documents go through the stages in order, each working on what the last one kept.

Documents without a recognisable language go first, then all but one of each group of near
duplicates and every document with benchmark text; secrets are blanked out, and what is left is
mixed so that languages and sources weigh the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bouncebook.llm import credentials, decontamination, language, shingle_join
from bouncebook.llm.queries import mix_documents
from bouncebook.llm.tables import broadcast_if_small, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose most probable language is less likely than all others and none together."""
    rows = docs.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).alias("suffix"),
        F.col("source").alias("host"), F.regexp_extract("source", r"^[^0-9]*", 0).alias("domain"),
    )
    judged = language.identify(rows, docs)
    return _without(docs, judged.where("n_letters = 0 or probability < 0.5").withColumnRenamed("id", "doc_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and one row of each doc_id."""
    found = stored(shingle_join.near_duplicates(docs))
    left = docs.join(broadcast_if_small(found.where("doc_id <> component_id").select("doc_id").distinct()), "doc_id", "left_anti")
    repeated = broadcast_if_small(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").transform(stored))
    first = Window.partitionBy("doc_id").orderBy("text")
    once = left.join(repeated, "doc_id", "left_semi").withColumn("__row", F.row_number().over(first)).where("__row = 1").drop("__row")
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a ten-word passage of a benchmark item."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0"))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text."""
    return credentials.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents to train on, with the epochs in which each is used."""
    return mix_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("secrets", blank_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Send the documents of a folder through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without the rows that have the doc_id and text of a rejected one."""
    gone = broadcast_if_small(stored(rejected.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["__id"]) & (F.xxhash64(docs["text"]) == gone["__key"]), "left_anti")
