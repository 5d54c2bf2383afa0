"""Shards are exact, whole and uniformly random."""

from math import comb
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from bouncebook.llm import queries, sharding
from bouncebook.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


@pytest.mark.parametrize("rows,shards", [(0, 3), (1, 3), (7, 1), (1003, 8)])
def test_every_row_has_one_slot_and_sizes_differ_by_one(spark, rows, shards):
    table = spark.range(rows).select((F.col("id") % 900).alias("id"), F.lit(None).cast("string").alias("text"), F.lit("x").alias("slot"), F.lit(1).alias("part")).repartition(7)
    found = shuffle_into_shards(table, shards, cell_rows=40)
    assert sorted(found.columns) == ["id", "part", "shard", "slot", "text"]
    found = found.collect()
    assert sorted(r["id"] for r in found) == sorted(i % 900 for i in range(rows))
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(shards)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_counts_fill_both_margins(spark):
    sizes = spark.createDataFrame([(p, p % 7 * 50) for p in range(600)], "part long, count long")
    total = sum(p % 7 * 50 for p in range(600))
    room = [total - 1000, 0, 990, 10]
    found = communication_matrix(sizes, F.array(*[F.lit(r).cast("long") for r in room]), 3).collect()
    assert {r["part"]: sum(r["counts"]) for r in found} == {p: p % 7 * 50 for p in range(600)}
    assert [sum(r["counts"][k] for r in found) for k in range(4)] == room


@pytest.mark.parametrize("draws,marked,total", [(7, 5, 12), (40, 100, 400)])
def test_draws_follow_the_hypergeometric_law(spark, draws, marked, total):
    number = lambda n: F.lit(n).cast("long")
    rows = 50_000
    drawn = spark.range(rows).select(hypergeometric((F.col("id") + 0.5) / rows, number(draws), number(marked), number(total)).alias("x")).groupBy("x").count().collect()
    for r in drawn:
        expected = comb(marked, r["x"]) * comb(total - marked, draws - r["x"]) / comb(total, draws)
        assert abs(r["count"] / rows - expected) <= 1.01 / rows


def test_rows_of_one_partition_reach_every_shard_alike(spark):
    """Half of the rows lie in one partition; each shard should get about half of its rows from there."""
    table = spark.range(4000).repartitionByRange(2, "id")
    found = shuffle_into_shards(table, 4).groupBy("shard").agg(F.sum((F.col("id") < 2000).cast("int")).alias("low"), F.corr("slot", "id").alias("order")).collect()
    assert all(400 < r["low"] < 600 and abs(r["order"]) < 0.15 for r in found)


def test_whole_documents_are_dealt(spark, tmp_path, monkeypatch):
    """The texts go to the shards with their ids, and sizes and checksums are those of what arrived."""
    texts = {1: "a", 2: "\u00e9t\u00e9", 3: None, 4: "", 5: "a"}
    spark.createDataFrame([(k, t, "en") for k, t in texts.items()], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    dealt = []
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows, shards: dealt.append(rows.columns) or shuffle_into_shards(rows, shards))
    found = queries.document_shards(spark, str(tmp_path)).collect()
    assert dealt == [["doc_id", "text", "lang"]]
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {k: (len((t or "").encode()) + 1, crc32((t or "").encode())) for k, t in texts.items()}
