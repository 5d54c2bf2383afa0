"""Store, publish, change an input, refresh and read again."""

import os
import shutil

import pytest
from compare import SOURCE_TABLES, data_dir, diff


def _copy_sources(target: str, source_dir: str, skip: tuple[str, ...] = ()) -> str:
    os.makedirs(target)
    for table in SOURCE_TABLES:
        if table not in skip:
            shutil.copy(f"{source_dir}/{table}.parquet", f"{target}/{table}.parquet")
    return target


def test_register_views(spark):
    from bouncebook.jobs import pipeline

    frames = pipeline(spark, data_dir("sf0.001")).register_views(prefix="check_")
    for name, frame in frames.items():
        assert spark.table(f"check_{name}").count() == frame.count()
