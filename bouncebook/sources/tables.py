"""Loading the raw sources as DataFrames with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bouncebook.sources.schemas import SOURCE_SCHEMAS


class MissingSourceError(RuntimeError):
    """A source the report needs could not be read."""


class Sources:
    """The raw sources of the report, read lazily on first use.

    ``location`` is either a folder holding ``<name>.parquet`` for every source
    or a mapping from source name to its path.  Each table is read once per
    ``Sources`` object, with the declared schema, so Catalyst can prune columns
    and push filters into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, location: str | Mapping[str, str]):
        self.spark = spark
        self._location = location
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if isinstance(self._location, Mapping):
            return self._location[name]
        return f"{str(self._location).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source {name!r}")
        if name not in self._frames:
            try:
                frame = self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))
            except Exception as exc:  # Spark raises AnalysisException for a missing path
                raise MissingSourceError(f"source {name!r} cannot be read at {self.path(name)}") from exc
            self._frames[name] = frame
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def load_sources(spark: SparkSession, location: str | Mapping[str, str]) -> Sources:
    """Return the report's sources under ``location``."""
    return Sources(spark, location)
