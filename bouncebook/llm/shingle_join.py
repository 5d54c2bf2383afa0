"""Exact Jaccard similarity join of texts on their word shingles, through an index of group counts.

Every shingle is hashed into a group, and a document is the point of its counts in each group.
The summed minima of two points bound the shingles that two documents can share. The index has a
node for each fine group, holding the documents with a count there. As dense boxes over
hundreds of dimensions overlap and prune nothing, a document enters only the nodes of its first
groups in hash order, enough of them that similar documents meet several times. Documents with
equal sets are one before that. Near copies are first linked to the earliest document they meet
most often; what remains is compared only between different components and only where enough
shingles are shared at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.llm.graph import components
from bouncebook.llm.tables import broadcast_if_small, stored
from bouncebook.llm.words import blocks, mix

SHINGLE_WORDS = 5
#: Dimensions of the points by which overlaps are bounded.
GROUPS = 64
#: Texts are read, and their sets returned, in blocks of about this size, so workers stay small; a longer text is one block.
BLOCK_BYTES = 256 << 10


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` / 100.

    docs needs doc_id and text. A document's set holds its distinct runs of five words, A-Z in
    lower case; with fewer words, the whole sequence is its one element. Returns a row per input
    row: doc_id, n_shingles and component_id, the smallest doc_id reachable by links. Null and
    blank texts have empty sets and link with nothing; nor do rows with a null doc_id, whose
    component_id is null. Rows that share a doc_id count as one document when links are followed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = texts.mapInArrow(_sizes, "doc_id long, n long, digest long").transform(stored)
    found = _links(texts.where("doc_id is not null"), sizes.where("doc_id is not null and n > 0"), percent)
    groups = components(found).select(F.col("id").alias("doc_id"), "component")
    return sizes.join(groups, "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _links(texts: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect every two documents connected by the similarity."""
    equal = sizes.groupBy("n", "digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows").transform(stored)
    equal = sizes.join(broadcast_if_small(equal), ["n", "digest"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a < b").transform(stored)
    # A doc_id may stand for several texts; it can only be left out if each of them has an earlier equal.
    once = sizes.groupBy("doc_id").agg(F.count("*").alias("rows")).join(equal.groupBy("b").agg(F.count("*").alias("copies")), F.col("doc_id") == F.col("b"))
    texts = texts.join(broadcast_if_small(once.where("rows = copies").select("doc_id").transform(stored)), "doc_id", "left_anti")

    met = _with_nodes(texts.mapInArrow(_first_groups(percent), "node long, doc_id long"), "first < last", first=F.min("doc_id"), last=F.max("doc_id"))
    by_leader = met.groupBy("doc_id", "first").count()
    leaders = by_leader.groupBy("doc_id").agg(F.sum("count").alias("met"), F.max(F.struct(F.when(F.col("first") < F.col("doc_id"), F.col("count")).alias("times"), (-F.col("first")).alias("before"))).alias("best"))
    active = (
        leaders.join(sizes.select("doc_id", "n"), "doc_id")
        .where(F.col("met") >= _meetings(_share(F.col("n"), percent)))
        .select("doc_id", F.when(F.col("best.times") > 0, -F.col("best.before")).alias("leader"))
        .distinct()
        .transform(stored)
    )
    sets = _beside_leaders(texts, active, percent).transform(stored)
    copies = sets.where("alike").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).transform(stored)
    groups = components(copies).select(F.col("id").alias("doc_id"), "component")
    sets = sets.join(broadcast_if_small(groups), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    return equal.union(copies).union(_across(sets, percent))


def _beside_leaders(texts: DataFrame, active: DataFrame, percent: int) -> DataFrame:
    """Sets of the active documents, whether each is similar to its leader's, and the shingles that its leader lacks."""
    schema = "doc_id long, leader long, n long, counts array<int>, shingles array<long>"
    own = texts.join(broadcast_if_small(active), "doc_id").mapInArrow(_sets, schema)
    first = active.where("leader is not null").select(F.col("leader").alias("doc_id"), "leader").distinct().transform(stored)
    first = texts.join(broadcast_if_small(first), "doc_id").mapInArrow(_sets, schema)
    first = first.select("leader", F.col("n").alias("n_leader"), F.col("counts").alias("counts_leader"), F.col("shingles").alias("of_leader"))
    n = F.col("n") + F.col("n_leader")
    alike = _enough(_bound("counts", "counts_leader"), n, percent) & _enough(F.size(F.array_intersect("shingles", "of_leader")), n, percent)
    return own.join(first, "leader", "left").select(
        "doc_id", F.coalesce("leader", "doc_id").alias("leader"), "n", "n_leader", "counts", "shingles", F.coalesce(alike, F.lit(False)).alias("alike"),
        F.array_except("shingles", F.coalesce("of_leader", F.array().cast("array<long>"))).alias("altered"),
    )


def _across(sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different components, looked for where each shares enough at all.

    Shingles are ordered from rare to common, so passages that many unlike documents hold come last
    and bring none of them together. What two documents with a common leader share beyond the
    leader's own shingles is bounded too, so the many altered copies of one text meet in the nodes of
    their alterations, not in all others.
    """
    several = {"condition": "low < high", "low": F.min("component"), "high": F.max("component")}
    n, share = F.col("n"), _share(F.col("n"), percent)
    shared = lambda rows, nodes: _with_nodes(rows.select("doc_id", "component", F.explode(nodes).alias("node")), **several).groupBy("doc_id").agg(F.count("*").alias("shared"))
    # The first shingles alone already rule out most documents whose copies are all in one component.
    few = shared(sets, F.slice("shingles", F.lit(1), (n - share + F.floor((n + 7) / 8)).cast("int")))
    few = sets.select("doc_id", "n").join(broadcast_if_small(few.transform(stored)), "doc_id").where(F.col("shared") >= _meetings(share)).select("doc_id").distinct()
    sets = sets.join(broadcast_if_small(few.transform(stored)), "doc_id")
    own = F.transform("altered", lambda node: F.struct(node.alias("node"), F.lit(True).alias("own")))
    of_leader = F.transform(F.array_except("shingles", "altered"), lambda node: F.struct(node.alias("node"), F.lit(False).alias("own")))
    nodes = sets.select("doc_id", "component", "n", "leader", (n - F.size("altered")).alias("common"), F.inline(F.concat(own, of_leader)))
    of_doc = Window.partitionBy("doc_id")
    later = of_doc.orderBy(F.desc("held"), F.desc("node")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A partner of size m needs percent * (n + m) <= (100 + percent) * shared.
    able = (
        _with_nodes(nodes, "low < high", held=F.count("*"), **{k: several[k] for k in ("low", "high")}).drop("low", "high")
        .withColumns({"shared": F.count("*").over(of_doc), "left": F.count("*").over(later), "own_left": F.count_if("own").over(later)})
        .withColumn("reach", F.floor((100 + percent) * F.col("shared") / percent) - n)
        .where((F.col("reach") >= share) & ((F.col("left") >= share) | F.col("own") & (F.col("own_left") >= share - F.col("common"))))
        .drop("held", "shared").transform(stored)
    )
    # From the rarest shingle that two sets share, each must have enough left to reach the similarity;
    # and with a common leader, enough that the leader lacks.
    need = F.ceil(percent * (n + F.col("n_b")) / F.lit(100 + percent))
    beyond = need - F.least("common", "common_b")
    by_leader = (F.col("leader") == F.col("leader_b")) & (beyond > 0)
    fitting = F.expr("doc_id < doc_id_b and component <> component_b and n <= reach_b and n_b <= reach")
    pairs = (
        _meeting(able.where(F.col("left") >= share), several).where(fitting & ~by_leader & (F.least("left", "left_b") >= need))
        .union(_meeting(able.where("own").where(F.col("own_left") >= share - F.col("common")), several).where(fitting & by_leader & (F.least("own_left", "own_left_b") >= beyond)))
        .select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct().transform(stored)
    )
    met = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().transform(stored)
    return _verified(pairs, sets.join(broadcast_if_small(met), "doc_id", "left_semi"), percent)


def _meeting(rows: DataFrame, several: dict) -> DataFrame:
    """Both documents of each meeting in a node, the second with _b behind its column names."""
    near = _with_nodes(rows, "least <= reach", least=F.min("n")).drop("least")
    a = _with_nodes(near, **several).drop("low", "high")
    return a.join(a.select("node", *(F.col(c).alias(f"{c}_b") for c in a.columns if c != "node")), "node")


def _with_nodes(rows: DataFrame, condition: str, **summary: Column) -> DataFrame:
    """Rows with a summary of all rows of their node, for the nodes that meet a condition."""
    node = Window.partitionBy("node")
    return rows.withColumns({name: value.over(node) for name, value in summary.items()}).where(condition)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bound and then whose true overlap reach the similarity."""
    beside = lambda pairs, value: reduce(lambda p, side: p.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col(value).alias(f"of_{side}")), side), "ab", pairs)
    n = F.col("n_a") + F.col("n_b")
    pairs = beside(pairs, "counts").where(_enough(_bound("of_a", "of_b"), n, percent)).select("a", "b").distinct()
    return beside(pairs, "shingles").where(_enough(F.size(F.array_intersect("of_a", "of_b")), n, percent)).select("a", "b")


def _bound(a: str, b: str) -> Column:
    """Summed minima of two points: no two sets with these counts share more."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)


def _enough(overlap: Column, n: Column, percent: int) -> Column:
    """Whether sets of n shingles in all are similar with this overlap."""
    return (100 + percent) * overlap >= percent * n


def _share(n: Column, percent: int) -> Column:
    """ceil(percent / 100 * n): the least size of a partner, and the least overlap with any."""
    return F.floor((n * percent + 99) / 100)


def _meetings(n: Column) -> Column:
    """How often documents of at least n shingles meet in the index: ceil(n / 8)."""
    return F.floor((n + 7) / 8)


def _distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The rows of one block of texts after another, and the sorted distinct shingle hashes of each."""
    for batch in batches:
        for block in blocks(batch.column("text"), lower=True, size=BLOCK_BYTES):
            hashes, first = block.windows(SHINGLE_WORDS), block.first.tolist()
            found = []
            for lo, hi in zip(first, first[1:]):
                if hi - lo >= SHINGLE_WORDS:
                    h = np.sort(hashes[lo : hi - SHINGLE_WORDS + 1])
                    found.append(h[np.concatenate([[True], h[1:] != h[:-1]])])
                elif hi > lo:
                    found.append(mix(mix(block.hash[lo:hi] + np.arange(hi - lo, dtype=np.uint64)).sum(keepdims=True)))
                else:
                    found.append(np.zeros(0, np.uint64))
            yield batch.slice(block.rows.start, len(block.rows)), found


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each set, and a digest that equal sets share."""
    for rows, found in _distinct_shingles(batches):
        digests = np.array([mix(s).sum() for s in found], np.uint64)
        yield pa.record_batch({"doc_id": rows.column("doc_id"), "n": pa.array([len(s) for s in found], pa.int64()), "digest": digests.view(np.int64)})


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _first_groups(percent: int):
    """Nodes in which each document is entered: its groups in hash order, up to the number that makes partners meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _distinct_shingles(batches):
            nodes = [s[: len(s) - (len(s) * percent + 99) // 100 + (len(s) + 7) // 8] for s in found]
            values = (np.concatenate(nodes) >> np.uint64(16)).astype(np.int64)  # 2**48 groups stay sparse in the largest corpora
            yield pa.record_batch({"node": values, "doc_id": np.repeat(rows.column("doc_id").to_numpy(), [len(x) for x in nodes])})

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, found in _distinct_shingles(batches):
        sizes = np.array([len(s) for s in found])
        counts = np.concatenate([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in found]).astype(np.int32)
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"), "leader": rows.column("leader"), "n": sizes.astype(np.int64),
            "counts": _lists(counts, np.full(len(found), GROUPS)), "shingles": _lists(np.concatenate(found).view(np.int64), sizes),
        })
