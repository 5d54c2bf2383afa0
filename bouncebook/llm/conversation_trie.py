"""A prefix trie of conversations, built as a z-fast trie whose nodes are found by hashed handles.

Conversations are sequences of turns; equal beginnings are stored once. The trie is compacted: an edge runs
over all depths at which nothing branches off or ends. An edge over the depths (above, depth] has as its
handle the two-fattest number in there, the one divisible by the highest power of two. The
hash of a conversation's first turns up to a handle tells whether it passes that edge, so a fat binary
search finds its exit node in about log2(length) look-ups, all conversations at once by joins.

Conversations are inserted in batches: of those that leave the trie at the same point with the same next
turn, one joins the trie, and the others continue from there in the next batch. The one is
chosen at random, so the number of batches stays about logarithmic. Each inserted conversation owns the path
from the point where it left the trie to its end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.llm.ordering import numbered
from bouncebook.llm.tables import stored

#: Depths of an edge that are listed in one array.
LISTED = 4096


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations.

    turns has conv_id (long), turn, role and text; a turn is its role and text, null being empty. Turns are ordered by
    `turn`, null first, equal ones by a hash. `conversations` lists all conv_id values, where some have no
    turns; by default those of turns. Rows with a null conv_id belong to no conversation and are
    left out. Without any conversation there are no rows.

    Returns per node, its members being the conversations that begin with it: conv_id (the smallest member), depth
    (its number of turns; 0 is the root), parent_conv_id (conv_id of its parent; null for the root), n_convs (members), n_children,
    n_leaves (childless nodes below or at it), saved_tokens (UTF-8 bytes that storing each turn below or
    at it once saves) and ends_sha256 (SHA-256 of the sorted, comma-joined ids of the members that end there).
    """
    paths, lengths = _paths(turns, conversations)
    first = lengths.agg(F.min("conv")).first()[0]
    batches, ended = _insert(paths, lengths, first)
    nodes = _totals(paths, batches, ended)
    return _expand(paths, nodes, batches, _digests(_ends(batches, ended)))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(conv, depth, h, bytes): hash and size of the first `depth` turns, from depth 0; and (conv, n), the number of turns.

    The hash combines position-dependent hashes of the turns by XOR, so parts of a long conversation can
    be hashed apart. Its two halves have 64 bits each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keys = [F.xxhash64(F.lit(half), role, text).alias(half) for half in ("x", "y")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").alias("conv"), "turn", *keys, F.octet_length(text).cast("long").alias("bytes"))
    placed = numbered(rows, "conv", ["turn", "x", "y"]).select("conv", "segment", F.col("place").alias("depth"), F.xxhash64("place", "x").alias("x"), F.xxhash64("place", "y").alias("y"), "bytes").transform(stored)
    combined = {"x": F.bit_xor, "y": F.bit_xor, "bytes": F.sum}
    earlier = Window.partitionBy("conv").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("conv", "segment").orderBy("depth")
    carried = placed.groupBy("conv", "segment").agg(*[f(c).alias(c) for c, f in combined.items()])
    carried = carried.select("conv", "segment", *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c, f in combined.items()])
    running = placed.select("conv", "segment", "depth", *[f(c).over(here).alias(c) for c, f in combined.items()]).join(carried, ["conv", "segment"])
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").alias("conv")).where("conv is not null").distinct()
    zero = F.lit(0).cast("long")
    paths = running.select(
        "conv", "depth", F.struct(F.col("x").bitwiseXOR(F.col("x_before")).alias("x"), F.col("y").bitwiseXOR(F.col("y_before")).alias("y")).alias("h"), (F.col("bytes") + F.col("bytes_before")).alias("bytes"),
    ).union(ids.select("conv", zero, F.struct(zero.alias("x"), zero.alias("y")), zero)).transform(stored)
    return paths, stored(paths.groupBy("conv").agg(F.max("depth").alias("n")))


def _insert(paths: DataFrame, lengths: DataFrame, first: int | None) -> tuple[list[DataFrame], DataFrame]:
    """Insert all conversations, beginning with `first`.

    Returns the batches (conv, owner, at, n): conv leaves the path of owner at depth `at` and owns the rest of its own; and
    (conv, owner, at) for conversations that end on the path of another one.
    """
    following = lambda located: located.join(paths.select("conv", (F.col("depth") - 1).alias("at"), F.col("h").alias("next")), ["conv", "at"], "left")
    batches = [stored(lengths.where(F.col("conv") == first).select("conv", F.lit(None).cast("long").alias("owner"), F.lit(-1).cast("long").alias("at"), "n"))]
    taken = paths.where((F.col("conv") == first) & (F.col("depth") == 1)).select(F.col("h").alias("next"), F.lit(True).alias("taken"))
    located = following(lengths.where(F.col("conv") != first).select("conv", "n", F.lit(first).cast("long").alias("owner"), F.lit(0).cast("long").alias("at")))
    located = stored(located.join(F.broadcast(taken), "next", "left"))
    ended = []
    while not located.isEmpty():
        chosen = located.where("at < n and taken is null").groupBy("at", "next").agg(F.min_by("conv", F.xxhash64("conv", F.lit(len(batches)))).alias("conv"))
        judged = stored(located.join(chosen.select("conv", F.lit(True).alias("chosen")), "conv", "left"))
        ended.append(judged.where("at = n").select("conv", "owner", "at"))
        batches.append(judged.where("chosen").select("conv", "owner", "at", "n"))
        waiting = judged.where("at < n and chosen is null").select("conv", "n", "at")
        if waiting.isEmpty():
            break
        located = stored(following(_exits(waiting, paths, _edges(batches, ended))).withColumn("taken", F.lit(None).cast("boolean")))
    none = batches[0].select("conv", "owner", "at").limit(0)
    return batches, stored(reduce(DataFrame.union, ended, none))


def _edges(batches: list[DataFrame], ended: list[DataFrame]) -> DataFrame:
    """(owner, above, depth, batch): the edges, each ending at a node where something ends or leaves the owner's path."""
    inserted = reduce(DataFrame.union, [batch.withColumn("batch", F.lit(i)) for i, batch in enumerate(batches)])
    points = inserted.select("conv", "n").union(inserted.select("owner", "at").where("owner is not null"))
    points = reduce(DataFrame.union, [e.select("owner", "at") for e in ended], points).toDF("owner", "depth").distinct()
    along = Window.partitionBy("owner").orderBy("depth")
    owned = points.join(inserted.select(F.col("conv").alias("owner"), F.col("at").alias("start"), "batch"), "owner")
    return stored(owned.select("owner", F.coalesce(F.lag("depth").over(along), "start").alias("above"), "depth", "batch"))


def _exits(waiting: DataFrame, paths: DataFrame, edges: DataFrame) -> DataFrame:
    """(conv, n, owner, at): where each waiting conversation leaves the trie, searched from the node at depth `at` that it passes."""
    edge = F.struct("owner", "above", F.col("depth").alias("below")).alias("found")
    top = F.greatest("above", F.lit(0))
    width = F.char_length(F.bin(top.bitwiseXOR(F.col("depth")))) - 1
    two_fattest = F.call_function("shiftleft", F.call_function("shiftright", F.col("depth"), width), width)
    signs = F.explode(F.array(F.struct(F.lit("handle").alias("sign"), two_fattest.alias("depth")), F.struct(F.lit("start").alias("sign"), (top + 1).alias("depth"))))
    named = edges.where("depth > 0").select(edge, F.col("owner").alias("conv"), signs.alias("at")).select("found", "conv", "at.*").join(paths, ["conv", "depth"])
    named = stored(named.select("sign", "depth", "h", "found"))
    handles, starts = (named.where(F.col("sign") == sign).drop("sign") for sign in ("handle", "start"))
    state = waiting.select("conv", "n", F.col("at").alias("low"), F.col("n").alias("high"), F.lit(None).cast(handles.schema["found"].dataType).alias("edge"))
    for bit in reversed(range(waiting.agg(F.max("n")).first()[0].bit_length())):
        probe = F.shiftleft(F.shiftright("low", bit) + 1, bit)
        state = state.withColumn("depth", F.when(probe <= F.col("high"), probe))
        state = state.join(paths.where(F.col("depth") % (1 << bit) == 0).select("conv", "depth", "h"), ["conv", "depth"], "left").join(handles, ["depth", "h"], "left")
        missed = F.col("found").isNull() & F.col("depth").isNotNull()
        state = state.select(
            "conv", "n", F.when(F.col("found").isNotNull(), F.least("found.below", "high")).otherwise(F.col("low")).alias("low"), F.when(missed, F.col("depth") - 1).otherwise(F.col("high")).alias("high"),
            F.coalesce("found", "edge").alias("edge"),
        )
    onward = state.withColumn("depth", F.col("low") + 1).join(paths.select("conv", "depth", "h"), ["conv", "depth"], "left").join(starts, ["depth", "h"], "left")
    last = stored(onward.select("conv", "n", F.coalesce("found", "edge").alias("edge")).select("conv", "n", "edge.*"))
    own = last.join(paths.select("conv", "depth", "h"), "conv").where("depth > above and depth <= below")
    common = own.join(paths.select(F.col("conv").alias("owner"), "depth", "h"), ["owner", "depth", "h"])
    return common.groupBy("conv", "n", "owner").agg(F.max("depth").alias("at"))


def _ends(batches: list[DataFrame], ended: DataFrame) -> DataFrame:
    """(owner, depth, conv): the node at which each conversation ends."""
    return reduce(DataFrame.union, [b.select("conv", "n", "conv") for b in batches] + [ended.select("owner", "at", "conv")]).toDF("owner", "depth", "conv")


def _totals(paths: DataFrame, batches: list[DataFrame], ended: DataFrame) -> DataFrame:
    """The edges with the counts of their lower nodes, summed from the last batch to the first.

    What leaves a path was inserted in a later batch than the path itself, so its totals are known.
    """
    size = lambda end: paths.select(F.col("conv").alias("owner"), F.col("depth").alias(end), F.col("bytes").alias(f"bytes_{end}"))
    members = _ends(batches, ended).groupBy("owner", "depth").agg(F.count("*").alias("n"), F.min("conv").alias("smallest"))
    edges = _edges(batches, [ended]).join(members, ["owner", "depth"], "left").join(size("depth"), ["owner", "depth"]).join(size("above"), ["owner", "above"], "left")
    edges = stored(edges.withColumn("bytes", F.col("bytes_depth") - F.coalesce("bytes_above", F.lit(0))).drop("bytes_depth"))
    upwards = Window.partitionBy("owner").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = Window.partitionBy("owner").orderBy(F.desc("depth"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    branches = batches[0].where("false").select(F.col("owner"), F.col("at").alias("depth"), *[F.lit(0).cast("long").alias(f"b_{c}") for c in ("n", "smallest", "leaves", "saved")])
    done = []
    for i in reversed(range(len(batches))):
        joined = branches.groupBy("owner", "depth").agg(F.count("*").alias("branches"), F.sum("b_n").alias("b_n"), F.min("b_smallest").alias("b_smallest"), F.sum("b_leaves").alias("b_leaves"), F.sum("b_saved").alias("b_saved"))
        here = edges.where(F.col("batch") == i).join(joined, ["owner", "depth"], "left").withColumn("n_children", zero("branches") + F.when(F.row_number().over(below) == 1, 0).otherwise(1))
        here = here.withColumns({
            "n_convs": F.sum(zero("n") + zero("b_n")).over(upwards), "conv_id": F.min(F.least("smallest", "b_smallest")).over(upwards),
            "n_leaves": F.sum(zero("b_leaves") + (F.col("n_children") == 0).cast("long")).over(upwards),
        })
        here = here.withColumn("saved", F.sum(zero("b_saved") + (F.col("n_convs") - 1) * F.col("bytes")).over(upwards))
        done.append(stored(here.select("owner", "above", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "bytes_above")))
        tops = done[-1].groupBy(F.col("owner").alias("conv")).agg(F.max("n_convs").alias("b_n"), F.min("conv_id").alias("b_smallest"), F.max("n_leaves").alias("b_leaves"), F.max("saved").alias("b_saved"))
        branches = branches.union(batches[i].where("owner is not null").join(tops, "conv").select("owner", F.col("at").alias("depth"), "b_n", "b_smallest", "b_leaves", "b_saved"))
    return reduce(DataFrame.union, done)


def _expand(paths: DataFrame, nodes: DataFrame, batches: list[DataFrame], digests: DataFrame) -> DataFrame:
    """One row for each depth of every edge. Within an edge all nodes have the same members and one child."""
    left_at = reduce(DataFrame.union, batches).select(F.col("conv").alias("own"), F.col("owner"), F.col("at").alias("depth"))
    above_path = left_at.join(nodes.select("owner", "depth", F.col("conv_id").alias("up")), ["owner", "depth"]).select(F.col("own").alias("owner"), "up")
    along = Window.partitionBy("owner").orderBy("depth")
    edges = nodes.withColumn("previous", F.lag("conv_id").over(along)).join(above_path, "owner", "left").join(digests, ["owner", "depth"], "left").withColumnRenamed("depth", "below")
    edges = edges.withColumn("from", F.explode(F.sequence(F.col("above") + 1, "below", F.lit(LISTED).cast("long"))))
    listed = edges.withColumn("depth", F.explode(F.sequence("from", F.least(F.col("from") + LISTED - 1, "below"))))
    before = paths.select(F.col("conv").alias("owner"), (F.col("depth") + 1).alias("depth"), F.col("bytes").alias("passed"))
    is_node = F.col("depth") == F.col("below")
    passed = F.coalesce("passed", F.lit(0)) - F.coalesce("bytes_above", F.lit(0))
    return listed.join(before, ["owner", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("above") + 1, F.coalesce("previous", "up")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(is_node, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * passed).alias("saved_tokens"),
        F.coalesce(F.when(is_node, F.col("ends_sha256")), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _digests(ends: DataFrame) -> DataFrame:
    """(owner, depth, ends_sha256), hashing the ids in order as they stream by, however many end at one node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            finished = []
            for owner, depth, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if (owner, depth) == node:
                    digest.update(b",%d" % conv)
                else:
                    if node:
                        finished.append((*node, digest.hexdigest()))
                    node, digest = (owner, depth), hashlib.sha256(b"%d" % conv)
            yield _rows(finished)
        yield _rows([(*node, digest.hexdigest())] if node else [])

    def _rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.record_batch({"owner": pa.array([f[0] for f in found], pa.int64()), "depth": pa.array([f[1] for f in found], pa.int64()), "ends_sha256": pa.array([f[2] for f in found], pa.string())})

    return ends.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "conv").mapInArrow(run, "owner long, depth long, ends_sha256 string")
