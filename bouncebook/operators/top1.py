"""One row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__top1_rank"


def top1(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order`` (NULL keys form one group).

    ``row_number() = 1`` lets Spark plan a partial ``WindowGroupLimit`` before
    the shuffle, so every map task already reduces each group to one row and a
    hot key costs no more than a cold one.  Give ``order`` enough columns to
    make the choice deterministic where ties matter.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)
