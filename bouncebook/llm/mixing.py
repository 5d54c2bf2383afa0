"""Mixing of sources to target weights, down a tree of levels such as domain, language and source."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.llm.tables import stored

#: Parts of each leaf's random order whose token sums are taken first, so no leaf is ordered in one task.
PARTS = 1024


def mix_sources(docs: DataFrame, levels: dict[str, Column], tokens: Column, share: float = 1.0, max_epochs: int = 4, seed: int = 0, weights: DataFrame | None = None) -> DataFrame:
    """Choose documents so that every branch of the tree gets its weight of the tokens.

    levels names the tree's levels from the root down with the column of docs that gives each.
    The budget is `share` of all tokens. It is split among the branches below each node by
    weight; a branch cannot take more than `max_epochs` times its tokens, and what it leaves goes
    to its siblings by weight, and only if they are full too to the siblings of its ancestors.
    weights holds the level columns, null below the weighted node, and weight; other nodes weigh 1.
    A leaf's documents are taken in a seeded order, anew for each epoch, up to its budget: the
    document that crosses it is left out. Returns doc_id, the levels, n_tokens and epoch, with a row for
    each time a document is used. Null levels are a branch of their own; documents without tokens
    are not chosen; repeated rows count as documents of their own.
    """
    names = list(levels)
    rows = stored(docs.select("doc_id", *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()), tokens.cast("long").alias("n_tokens"), F.xxhash64("doc_id", "text").alias("key")).where("n_tokens > 0"))
    leaves = rows.groupBy(names).agg(F.sum("n_tokens").alias("held"))
    budgets = stored(_budgets(leaves, names, share, max_epochs, weights))
    chosen = rows.join(budgets, names).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.least(F.lit(max_epochs - 1), F.floor(F.col("budget") / F.col("held"))).cast("int"))))
    chosen = chosen.withColumn("place", F.xxhash64("key", "epoch", F.lit(seed))).withColumn("left", F.col("budget") - F.col("epoch") * F.col("held"))
    whole = F.col("left") >= F.col("held")
    last = chosen.where(~whole).withColumn("part", F.shiftrightunsigned("place", 54))
    sums = last.groupBy(*names, "part").agg(F.sum("n_tokens").alias("in_part"))
    before = Window.partitionBy(names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*names, "part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(*names, "part").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = last.join(starts, [*names, "part"]).withColumn("upto", F.col("start") + F.sum("n_tokens").over(within)).where("upto <= left")
    result = ["doc_id", *names, "n_tokens", "epoch"]
    return chosen.where(whole).select(result).union(cut.select(result))


def _budgets(leaves: DataFrame, names: list[str], share: float, max_epochs: int, weights: DataFrame | None) -> DataFrame:
    """Budget of every leaf, split level by level from the root."""
    nodes = leaves.agg((F.sum("held") * share).alias("budget"))
    for depth in range(1, len(names) + 1):
        path, parent = names[:depth], names[: depth - 1]
        branches = leaves.groupBy(path).agg(F.sum("held").alias("held"))
        branches = branches.join(nodes, parent) if parent else branches.join(F.broadcast(nodes))
        if weights is not None:
            own = weights.where(F.col(path[-1]).isNotNull() & F.coalesce(*(F.col(n) for n in names[depth:]), F.lit(None)).isNull()).select(*path, "weight")
            branches = branches.join(own, path, "left")
        else:
            branches = branches.withColumn("weight", F.lit(1.0))
        branches = branches.select(*path, "held", "budget", F.coalesce("weight", F.lit(1.0)).cast("double").alias("weight"), F.array(*map(F.col, parent)).cast("array<string>").alias("parent"))
        schema = ", ".join(f"`{n}` string" for n in path) + ", held long, budget double"
        nodes = branches.groupBy("parent").applyInPandas(_split(path, max_epochs), schema)
        nodes = nodes if depth == len(names) else nodes.drop("held")
    return nodes


def _split(path: list[str], max_epochs: int):
    def run(siblings: pd.DataFrame) -> pd.DataFrame:
        """Fill the siblings in proportion to their weights; full ones leave their rest to the others."""
        room, weight, left = siblings["held"].to_numpy() * float(max_epochs), siblings["weight"].to_numpy(), float(siblings["budget"].iloc[0])
        given, open_ = np.zeros(len(room)), weight > 0
        while left > 1e-6 and open_.any():
            part = np.where(open_, left * weight / weight[open_].sum(), 0)
            full = open_ & (given + part >= room)
            if not full.any():
                given += part
                break
            left -= (room - given)[full].sum()
            given[full] = room[full]
            open_ &= ~full
        return siblings.assign(budget=given)[[*path, "held", "budget"]]

    return run
