"""Loan snapshot history without overlaps: at most one state per loan at any instant."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampNTZType

from bouncebook.functions.calendar import midnight

_NEVER = float("inf")
_KEYS = ("__block", "__start", "__end", "__updated", "__tie")


def repaired_loan_history(snapshots: DataFrame, block_days: int = 30) -> DataFrame:
    """The version of each loan in force at every instant, as spans that never overlap.

    A version covers the instants from ``dbt_valid_from`` up to, not including,
    ``dbt_valid_to`` (NULL: for ever).  Where several cover an instant, the one
    updated last is in force (a NULL update time ranking latest), then the one
    that starts last, then a fixed one.  Each longest span in which one version
    is in force gives a row with the span's bounds and the version's other
    columns.  A version interrupted by a correction gives two rows; versions
    never in force, exact repeats and rows without a loan or start give none.

    A sweep over sorted starts keeps the open versions in a heap.  Loans are
    swept in blocks of ``block_days``, so one with a long history is shared by many
    tasks, and a task holds only the versions open at one time.  Spans cut
    at a block's edge are joined again.
    """
    columns = snapshots.columns
    versions = snapshots.where(
        F.col("driven_ubl_guid").isNotNull() & F.col("dbt_valid_from").isNotNull()
        & (F.col("dbt_valid_to").isNull() | (F.col("dbt_valid_from") < F.col("dbt_valid_to")))
    ).distinct()

    block = lambda at: F.floor(F.unix_date(F.to_date(at)) / F.lit(block_days)).cast("int")
    opens = lambda number: midnight(F.date_add(F.lit("1970-01-01").cast("date"), number * block_days))
    # Nothing new starts after a loan's last start, so its last block has no end.
    last = versions.groupBy("driven_ubl_guid").agg(F.max(block(F.col("dbt_valid_from"))).alias("__last"))
    final = block(F.col("dbt_valid_to") - F.expr("INTERVAL '0.000001' SECOND"))
    cut = versions.join(last, "driven_ubl_guid").withColumn(
        "__block", F.explode(F.sequence(block(F.col("dbt_valid_from")), F.least("__last", final)))
    )
    in_last = F.col("__block") == F.col("__last")
    cut = cut.select(
        *columns,
        "__block",
        F.greatest("dbt_valid_from", opens(F.col("__block"))).alias("__start"),
        F.when(in_last, F.col("dbt_valid_to")).otherwise(F.least("dbt_valid_to", opens(F.col("__block") + 1))).alias("__end"),
        F.col("dbt_updated_at").alias("__updated"),
        F.xxhash64(*columns).alias("__tie"),
    )
    order = ["driven_ubl_guid", "__block", "__start"]
    swept = cut.repartition("driven_ubl_guid", "__block").sortWithinPartitions(*order).mapInArrow(_sweep, _swept_schema(snapshots))
    return _joined(swept).select(*[F.col(_bound(c)).alias(c) for c in columns])


def _swept_schema(snapshots: DataFrame) -> StructType:
    schema = StructType(list(snapshots.schema.fields))
    for name, kind in zip(_KEYS, (IntegerType(), TimestampNTZType(), TimestampNTZType(), TimestampNTZType(), LongType())):
        schema = schema.add(name, kind)
    return schema


def _bound(column: str) -> str:
    return {"dbt_valid_from": "__start", "dbt_valid_to": "__until"}.get(column, column)


def _joined(pieces: DataFrame) -> DataFrame:
    """Pieces of one version that touch become one span, from ``__start`` to ``__until``."""
    version = ["driven_ubl_guid", "dbt_valid_from", "__tie"]
    by_start = Window.partitionBy(*version).orderBy("__start")
    fresh = ~F.lag("__end").over(by_start).eqNullSafe(F.col("__start"))
    spans = pieces.withColumn("__fresh", fresh).withColumn("__span", F.sum(F.col("__fresh").cast("int")).over(by_start))
    whole = Window.partitionBy(*version, "__span").orderBy("__start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return spans.withColumn("__until", F.last("__end").over(whole)).where("__fresh")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each (loan, block) into the pieces in which one version is in force; rows come sorted by start."""
    group, clock, count = None, None, 0
    active: list[tuple] = []  # (rank, number, end, batch, row), the version in force first
    pieces: list[list] = []  # [batch, row, start, end]

    def advance(until: float) -> None:
        nonlocal clock
        while active and clock < until:
            _, _, end, batch, row = active[0]
            if end <= clock:
                heapq.heappop(active)
                continue
            upto = min(end, until)
            if pieces and pieces[-1][0] is batch and pieces[-1][1] == row and pieces[-1][3] == clock:
                pieces[-1][3] = upto
            else:
                pieces.append([batch, row, clock, upto])
            clock = upto

    for batch in batches:
        at = lambda name: batch.column(batch.schema.get_field_index(name))
        micros = lambda name: at(name).cast(pa.int64()).to_pylist()
        rows = zip(at("driven_ubl_guid").to_pylist(), at("__block").to_pylist(), micros("__start"), micros("__end"), micros("__updated"), micros("dbt_valid_from"), at("__tie").to_pylist())
        for row, (loan, block, start, end, updated, valid_from, tie) in enumerate(rows):
            if (loan, block) != group:
                advance(_NEVER)
                active.clear()
                group, clock = (loan, block), start
            advance(start)
            clock = max(clock, start)
            count += 1
            rank = (-_NEVER if updated is None else -updated, -valid_from, tie)
            heapq.heappush(active, (rank, count, _NEVER if end is None else end, batch, row))
        yield from _cut(pieces[:-1])
        del pieces[:-1]
    advance(_NEVER)
    yield from _cut(pieces)


def _cut(pieces: list[list]) -> Iterator[pa.RecordBatch]:
    """The rows of the pieces, batch by batch, with the pieces' bounds."""
    by_batch: dict[int, list[list]] = {}
    for piece in pieces:
        by_batch.setdefault(id(piece[0]), []).append(piece)
    for found in by_batch.values():
        rows = found[0][0].take(pa.array([p[1] for p in found], pa.int64()))
        for name, bounds in (("__start", [p[2] for p in found]), ("__end", [None if p[3] == _NEVER else p[3] for p in found])):
            i = rows.schema.get_field_index(name)
            rows = rows.set_column(i, rows.schema.field(i), pa.array(bounds, pa.int64()).cast(pa.timestamp("us")))
        yield rows
