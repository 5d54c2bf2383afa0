"""Small source tables built inside tests.

All ids, dates and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from bouncebook.sources.schemas import SOURCE_SCHEMAS


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows``; plain numbers in decimal columns become Decimals."""
    struct = spark.createDataFrame([], schema).schema
    decimal_at = [i for i, f in enumerate(struct.fields) if isinstance(f.dataType, DecimalType)]

    def fix(row):
        row = list(row)
        for i in decimal_at:
            if isinstance(row[i], (int, float)):
                row[i] = Decimal(str(row[i]))
        return tuple(row)

    return spark.createDataFrame([fix(r) for r in rows], struct)


def write_sources(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every source (empty unless given) as ``folder/<name>.parquet``; returns the folder."""
    for name, schema in SOURCE_SCHEMAS.items():
        frame(spark, tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
