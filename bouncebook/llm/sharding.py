"""A uniform shuffle of a table into shards of exact size, with one exchange of the rows.

How many rows each partition sends to each shard is drawn first: in a uniformly random order these
counts follow a multivariate hypergeometric law, so they can be drawn from the partition sizes
alone. Every partition then permutes its rows locally and deals them out by those counts, and the
rows are permuted again where they arrive. All steps are built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.llm.ordering import ROW_BITS
from bouncebook.llm.tables import broadcast_if_small, stored

#: Partitions whose counts are drawn one after another; blocks of them are drawn in parallel.
BLOCK = 256


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, cell_rows: int = 50_000) -> DataFrame:
    """Every row once, with its `shard` (0 to shards - 1) and its `slot` there, gapless from 0.

    Shard sizes differ by one at most, and every such arrangement of the rows is equally likely.
    Equal rows and rows of nulls are dealt like any others; an empty table gives an empty result.
    Columns of rows named shard or slot are replaced. The rows of a shard are ordered in cells of about
    `cell_rows` rows, so no task holds a whole shard. The same rows in the same files and partitions
    with the same seed give the same arrangement.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    permuted = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.rand(seed).alias("u")).sortWithinPartitions("u")
    permuted = stored(permuted.select("row", F.monotonically_increasing_id().alias("id")))
    partition = F.shiftright("id", ROW_BITS)
    sizes = stored(permuted.groupBy(partition.alias("part")).count())
    total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    room = F.array(*[F.lit(total // shards + (k < total % shards)).cast("long") for k in range(shards)])
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda k: F.aggregate(F.slice("counts", 1, k), F.lit(0).cast("long"), lambda a, n: a + n))
    dealt = communication_matrix(sizes, room, seed).select("part", ends.alias("ends")).transform(stored)

    cells = 1 << max(0, (total // shards // cell_rows)).bit_length()
    order = F.xxhash64(F.lit(seed), F.lit("order within the shard"), "id")
    placed = permuted.join(broadcast_if_small(dealt), partition == F.col("part")).select(
        "row", "id", order.alias("order"), F.pmod(order, F.lit(cells)).alias("cell"),
        F.size(F.filter("ends", lambda end: end <= F.col("id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))).alias("shard"),
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "cell").orderBy("order", "id")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    numbered = placed.withColumn("nth", F.row_number().over(within)).join(broadcast_if_small(stored(offsets)), ["shard", "cell"])
    return numbered.select(*kept, "shard", (F.col("offset") + F.col("nth") - 1).alias("slot"))


def communication_matrix(sizes: DataFrame, room: Column, seed: int) -> DataFrame:
    """(part, counts): how many rows of each partition go to each shard.

    sizes has part and count; room is the array of shard sizes and has the same total. Blocks of
    partitions get their counts first, then the partitions share out those of their block.
    """
    listed = lambda part: F.sort_array(F.collect_list(F.struct(part.cast("long").alias("part"), F.col("count").alias("n")))).alias("parts")
    blocks = sizes.groupBy(F.floor(F.col("part") / BLOCK).alias("block")).agg(F.sum("count").alias("count"), listed(F.col("part")))
    by_block = blocks.agg(listed(F.col("block"))).select(F.explode(_dealt(F.col("parts"), room, F.lit(f"{seed} blocks"))).alias("dealt"))
    by_block = by_block.select(F.col("dealt.part").alias("block"), F.col("dealt.counts").alias("room"))
    shared = blocks.join(by_block, "block").select(F.explode(_dealt(F.col("parts"), F.col("room"), F.lit(f"{seed} partitions"))).alias("dealt"))
    return shared.select("dealt.part", "dealt.counts")


def _dealt(parts: Column, room: Column, salt: Column) -> Column:
    """One (part, counts) for each (part, n), counts being drawn without replacement from what is left of room."""
    number = F.lit(0).cast("long")
    none = F.array().cast("array<struct<part:bigint,counts:array<bigint>>>")

    def deal(state: Column, part: Column) -> Column:
        start = F.struct(part["n"].alias("n"), F.aggregate(state["room"], number, lambda a, r: a + r).alias("rest"), F.array().cast("array<bigint>").alias("counts"))

        def fill(to: Column, free: Column) -> Column:
            u = F.shiftrightunsigned(F.xxhash64(salt, part["part"], F.size(to["counts"])), 11) * F.lit(2.0**-53)
            return _once(hypergeometric(u, to["n"], free, to["rest"]), lambda x: F.struct(
                (to["n"] - x).alias("n"), (to["rest"] - free).alias("rest"), F.concat(to["counts"], F.array(x)).alias("counts")))

        return _once(F.aggregate(state["room"], start, fill)["counts"], lambda counts: F.struct(
            F.zip_with(state["room"], counts, lambda r, x: r - x).alias("room"),
            F.concat(state["out"], F.array(F.struct(part["part"].alias("part"), counts.alias("counts")))).alias("out")))

    return F.aggregate(parts, F.struct(room.alias("room"), none.alias("out")), deal)["out"]


def hypergeometric(u: Column, draws: Column, marked: Column, total: Column) -> Column:
    """How many of `draws` rows taken from `total` are among the `marked` ones, from a uniform u in [0, 1).

    The inverse of the distribution function. Weights of neighbouring values have a simple ratio, so they
    are summed upwards from a point below which less than the precision of a double lies.
    """
    n, m, t = (c.cast("double") for c in (draws, marked, total))
    mean = n * m / F.greatest(t, F.lit(1.0))
    spread = 9 * F.sqrt(mean * (t - m) / F.greatest(t, F.lit(1.0)) * (t - n) / F.greatest(t - 1, F.lit(1.0))) + 25
    low, high = F.greatest(F.lit(0.0), n + m - t, F.floor(mean - spread).cast("double")), F.least(n, m, F.ceil(mean + spread).cast("double"))
    known = F.struct(u.alias("u"), n.alias("n"), m.alias("m"), t.alias("t"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    def draw(k: Column) -> Column:
        next_weight = lambda w, x: w * (k["m"] - x) * (k["n"] - x) / ((x + 1) * (k["t"] - k["m"] - k["n"] + x + 1))
        values = F.sequence(k["low"], k["high"])
        summed = F.aggregate(values, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")), lambda a, x: F.struct(next_weight(a["w"], x).alias("w"), (a["sum"] + a["w"]).alias("sum")))["sum"]
        first = lambda goal: F.struct(F.lit(1.0).alias("w"), goal.alias("left"), k["low"].alias("value"))
        step = lambda a, x: F.struct(next_weight(a["w"], x).alias("w"), (a["left"] - a["w"]).alias("left"), (a["value"] + (a["left"] >= a["w"]).cast("long")).alias("value"))
        return F.least(k["high"], F.aggregate(values, first(k["u"] * summed), step)["value"])

    return _once(known, draw)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed a single time."""
    return F.transform(F.array(value), use)[0]
