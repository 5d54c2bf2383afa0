"""Labels joined to documents for training, without the rows held out for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training; decided by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, column: str, folds: int = 3, fold: int = 1) -> DataFrame:
    """One row (doc_id, label) for each document with a 0/1 label outside the held-out fold."""
    known = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(folds, fold))
    return known.groupBy("doc_id").agg(F.max(column).alias("label"))
