"""Stable one-to-one matching of two sides that both have preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stable_matching(pairs: DataFrame, left: str, right: str, left_prefers: list[Column], right_prefers: list[Column]) -> DataFrame:
    """The stable matching of ``pairs`` that is best for every ``left``.

    ``pairs`` has one row per allowed pair.  Each side prefers the pair that comes first by its
    columns, ascending; equal ones are ordered by the partner's id.  Every left asks its favourite,
    every right keeps the best that ask it, and all pairs that a right likes less than the one it
    keeps are dropped, until none is.  Each round is one aggregation per side, checkpointed, so the
    work of a round is spread over all ids, however long the chains of displaced partners are.
    Returns (left, right).
    """
    open_pairs = pairs.select(
        left, right, F.struct(*left_prefers, F.col(right).alias("__right")).alias("__for_left"),
        F.struct(*right_prefers, F.col(left).alias("__left")).alias("__for_right"),
    ).checkpoint()
    count = open_pairs.count()
    while True:
        asked = open_pairs.groupBy(left).agg(F.min(F.struct("__for_left", "__for_right")).alias("__best")).select(
            left, F.col("__best.__for_left.__right").alias(right), F.col("__best.__for_right").alias("__for_right")
        )
        kept = asked.groupBy(right).agg(F.min("__for_right").alias("__kept"))
        left_over = open_pairs.join(kept, right, "left").where(F.col("__kept").isNull() | (F.col("__for_right") <= F.col("__kept")))
        open_pairs, before = left_over.drop("__kept").checkpoint(), count
        count = open_pairs.count()
        if count == before:  # nobody was turned down
            return asked.select(left, right)
