"""Backward as-of join: the latest right row at or before each left row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BY, _T, _KIND, _SEG, _LEFT, _CAND = "__by", "__t", "__kind", "__seg", "__left", "__cand"


def latest_at_or_before(
    left: DataFrame,
    right: DataFrame,
    left_by: str,
    left_time: str,
    right_by: str,
    right_time: str,
    values: Sequence[str],
    matched_time: str,
) -> DataFrame:
    """Attach to each ``left`` row the right row with the same key and the
    greatest ``right_time <= left_time``.

    Returns the left columns plus ``matched_time`` (that right row's time) and
    ``values``; all NULL when there is no such row or the left key or time is
    NULL.  The value is taken from the latest row even when it is NULL.  Right
    rows sharing one time should already be reduced to one.

    Left and right rows are merged into one time line per key and the latest
    right row is carried forward.  To keep a key with a very long time line
    from landing in one task, the line is cut into calendar-month segments:
    the carry runs inside each ``(key, month)`` segment, and a small per-segment
    summary supplies what earlier months carried in.
    """
    left_cols = left.columns
    usable = left.where(F.col(left_by).isNotNull() & F.col(left_time).isNotNull())
    unusable = left.where(F.col(left_by).isNull() | F.col(left_time).isNull())

    cand = F.struct(F.col(right_time).alias(matched_time), *[F.col(v) for v in values])
    lefts = usable.select(
        F.col(left_by).alias(_BY), F.col(left_time).alias(_T), F.lit(1).alias(_KIND),
        F.struct(*[F.col(c) for c in left_cols]).alias(_LEFT),
    )
    rights = right.where(F.col(right_by).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_by).alias(_BY), F.col(right_time).alias(_T), F.lit(0).alias(_KIND), cand.alias(_CAND)
    )
    line = lefts.unionByName(rights, allowMissingColumns=True).withColumn(
        _SEG, F.date_trunc("month", F.col(_T))
    )

    inside = Window.partitionBy(_BY, _SEG).orderBy(_T, _KIND).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried_inside = line.withColumn("__in_seg", F.last(_CAND, ignorenulls=True).over(inside)).where(
        F.col(_KIND) == 1
    )

    earlier = Window.partitionBy(_BY).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    segments = (
        line.groupBy(_BY, _SEG)
        .agg(F.max(_CAND).alias("__seg_last"))
        .withColumn("__from_before", F.last("__seg_last", ignorenulls=True).over(earlier))
        .select(_BY, _SEG, "__from_before")
    )
    matched = (
        carried_inside.join(segments, on=[_BY, _SEG], how="left")
        .withColumn("__m", F.coalesce("__in_seg", "__from_before"))
        .select(*[F.col(f"{_LEFT}.{c}").alias(c) for c in left_cols],
                F.col(f"__m.{matched_time}").alias(matched_time),
                *[F.col(f"__m.{v}").alias(v) for v in values])
    )
    value_types = dict(right.dtypes)
    missing = unusable.select(
        *left_cols,
        F.lit(None).cast(value_types[right_time]).alias(matched_time),
        *[F.lit(None).cast(value_types[v]).alias(v) for v in values],
    )
    return matched.unionByName(missing)
