"""Intermediate tables in the shared checkpoint folder, and broadcasts whose size is checked first."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(rows: DataFrame) -> DataFrame:
    """Write rows as Parquet under spark.checkpoint.dir and return a scan of the written table.

    The table cuts the lineage, survives lost executors and, unlike a checkpoint, is compressed
    and has a known size. It stays in the folder, as Spark's own checkpoints do by default.
    """
    spark = rows.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, limit: int = 500_000) -> DataFrame:
    """Mark narrow stored rows for a broadcast join if there are at most `limit`; else Spark shuffles them."""
    return F.broadcast(rows) if rows.count() <= limit else rows
