"""Near-duplicate embeddings by lattice hashing.

Each table projects a unit vector onto random orthogonal blocks of eight dimensions and decodes
every block to the nearest point of the E8 lattice, the densest packing there, so near vectors
mostly fall into one cell. The second-nearest points give the neighbouring cells to probe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouncebook.llm.graph import components
from bouncebook.llm.tables import stored
from bouncebook.llm.words import mix

TABLES, BLOCKS, SCALE = 16, 3, 3.5


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group vectors whose cosine is at least `cosine`, computed in double precision.

    vectors needs vec_id and embedding. Returns a row per input row: vec_id, n_links (other ids
    linked directly) and component_id, the smallest vec_id reachable by links. A vector that is
    null, empty, zero or has null or non-finite components links with nothing, as do vectors of
    different lengths. Equal vectors form one class before hashing, so copies cost nothing; a
    null vec_id has no links and a null component.
    """
    named = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = named.where(F.col("vec_id").isNotNull() & F.exists("v", lambda x: x != 0) & ~F.exists("v", bad))
    members = stored(usable.groupBy("v", "vec_id").agg(F.lit(1).alias("one")).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    cells = members.select("id", "v").mapInArrow(_cells, "cell long, id long, own boolean").transform(stored)
    met = cells.where("own").join(cells.withColumnRenamed("id", "other").drop("own"), "cell").where("id <> other")
    pairs = met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(members.select(F.col("id").alias(side), F.col("v").alias(f"v_{side}"), F.col("copies").alias(f"copies_{side}")), side)
    links = pairs.mapInArrow(_alike(cosine), "a long, b long, copies_a long, copies_b long").transform(stored)
    linked = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a")).groupBy("id").agg(F.sum("n").alias("n"))
    classes = (
        members.join(linked, "id", "left").join(components(links), "id", "left")
        .select("v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    found = usable.distinct().join(classes, "v").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select(F.col("vec_id").cast("long")).join(found, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _nearest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest lattice point and the nearest one of the other half of E8, both doubled to integers."""
    halves = []
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(1) % 2)
        worst = np.abs(y - point)[odd].argmax(1)
        point[odd, worst] += np.where(y[odd, worst] >= point[odd, worst], 1, -1)
        halves.append(point + shift)
    first = (((x - halves[0]) ** 2).sum(1) <= ((x - halves[1]) ** 2).sum(1))[:, None]
    return (2 * np.where(first, *halves)).astype(np.int64), (2 * np.where(first, *halves[::-1])).astype(np.int64)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, column = batch.column("id").to_numpy(), batch.column("v")
        lengths = column.value_lengths().to_numpy()
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            x = column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
            x = x / np.abs(x).max(1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            width = max(int(size), 8 * BLOCKS)
            x = np.pad(x, ((0, 0), (0, width - size))) * SCALE * np.sqrt(width / 64)
            for table in range(TABLES):
                axes = np.linalg.qr(np.random.default_rng([table, width]).normal(size=(width, 8 * BLOCKS)))[0]
                keys = []
                for block in range(BLOCKS):
                    both = _nearest(x @ axes[:, 8 * block : 8 * block + 8])
                    weights = np.random.default_rng([table, block, int(size), 1]).integers(1, 2**63, 8, dtype=np.uint64)
                    keys.append([mix((p.astype(np.uint64) * weights).sum(1)) for p in both])
                own = sum(k[0] for k in keys)
                for i, cell in enumerate([own, *(own - k[0] + k[1] for k in keys)]):
                    yield pa.record_batch({"cell": mix(cell + np.uint64(table)).view(np.int64), "id": ids[rows], "own": np.full(len(rows), i == 0)})


def _alike(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("v_a"), batch.column("v_b")
            same = np.flatnonzero(a.value_lengths().to_numpy() == b.value_lengths().to_numpy())
            batch, a, b = batch.take(pa.array(same)), a.take(pa.array(same)), b.take(pa.array(same))
            starts = np.concatenate([[0], np.cumsum(a.value_lengths().to_numpy())])[:-1].astype(np.int64)
            if len(same):
                x, y = (v.flatten().to_numpy() for v in (a, b))
                dot, xx, yy = (np.add.reduceat(v, starts) for v in (x * y, x * x, y * y))
                keep = pa.array(dot >= cosine * np.sqrt(xx) * np.sqrt(yy))
                yield batch.select(["a", "b", "copies_a", "copies_b"]).filter(keep)

    return run
