"""Numbering of ordered rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.llm.tables import stored

#: Bits of a row id below the number of its partition, as monotonically_increasing_id lays them out.
ROW_BITS = 33


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """rows with `place`, 1 for the first row of its group, and `segment`, the part of the sorted table it lies in.

    The table is range-partitioned by group and order, so a large group spreads over many
    segments; rows are counted within (group, segment) and the counts of earlier segments added.
    Nulls come first; rows that agree in all of `order` take any order among themselves.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("row_id", F.monotonically_increasing_id())
    ordered = stored(ordered).withColumn("segment", F.shiftright("row_id", ROW_BITS))
    before = Window.partitionBy(group).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ordered.groupBy(group, "segment").count().select(group, "segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    nth = F.row_number().over(Window.partitionBy(group, "segment").orderBy("row_id"))
    return ordered.withColumn("nth", nth).join(earlier, [group, "segment"]).withColumn("place", F.col("earlier") + F.col("nth")).drop("earlier", "nth", "row_id")
