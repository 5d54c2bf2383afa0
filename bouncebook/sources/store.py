"""Storing the report: versioned writes, a commit log and a published view.

Each refresh writes a complete new version folder, partitioned by
``posted_year``.  Only after the write succeeds is the version appended to a
small commit log; readers always resolve the latest committed version.  A run
that fails midway therefore leaves an uncommitted folder that nobody reads,
and readers never see a partial or empty report.

Data that is no longer needed is removed only where the same table object wrote it.
Folders of earlier runs are listed instead, for the store's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids are random hexadecimal text, which needs an entropy coder: Parquet's default leaves it at full length.
CODEC = "zstd"

#: So many keys at most are sent to the rows they are looked up in; for more, the rows are moved.
FEW_KEYS = 500_000

COMMIT_SCHEMA = "version STRING, committed_at TIMESTAMP_NTZ, row_count BIGINT"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def read_if_present(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if nothing is there.

    Only a missing path counts as nothing stored; any other failure to read is raised, so an
    unreachable store is never taken for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_stage(rows: DataFrame) -> DataFrame:
    """``rows`` written below the work folder, for later steps that read them more than once.

    Like a checkpoint this cuts the lineage, but readers take only the columns they need and
    know the size.
    """
    spark = rows.sparkSession
    path = f"{work_root(spark)}/stages/{uuid.uuid4().hex}"
    rows.write.option("compression", CODEC).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def remove_data(spark: SparkSession, folder: str) -> None:
    """Remove all data files of a folder that the caller has written itself.

    Overwriting it with no rows works on every file system that Spark writes to.
    """
    nothing = spark.createDataFrame([], "part INT, value INT")
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(folder)


class VersionedTable:
    """A table whose every write is a new, atomically committed version."""

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._written: set[str] = set()

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def write(self, df: DataFrame, version: str | None = None) -> str:
        """Write ``df`` as a new version and commit it; returns the version id."""
        version = version or new_version()
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.version_path(version))
        rows = self.spark.read.schema(self.schema).parquet(self.version_path(version)).count()
        commit = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), rows)], COMMIT_SCHEMA
        )
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        self._written.add(version)
        return version

    def versions(self) -> list[str]:
        """The complete versions that have not expired, oldest first."""
        log = read_if_present(self.spark, COMMIT_SCHEMA, self.commits_path)
        if log is None:
            return []
        expired = self._logged("_expired")
        return [r["version"] for r in log.orderBy("committed_at", "version").collect() if r["version"] not in expired]

    def latest_version(self) -> str | None:
        return next(reversed(self.versions()), None)

    def published_version(self) -> str | None:
        """The version that the view was last pointed at."""
        return next(reversed(self._logged("_published")), None)

    def _logged(self, log: str) -> list[str]:
        rows = read_if_present(self.spark, "version STRING, at TIMESTAMP_NTZ", f"{self.root}/{log}")
        return [] if rows is None else [r["version"] for r in rows.orderBy("at", "version").collect()]

    def _log(self, log: str, versions: list[str]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = self.spark.createDataFrame([(v, now) for v in versions], "version STRING, at TIMESTAMP_NTZ")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{log}")

    def expire(self, keep: int) -> list[str]:
        """Expire all versions but the latest ``keep`` and the published one, and remove their data.

        Only complete versions count, so a stopped write never pushes one out.  Versions
        are logged as expired before their data goes, so no reader picks one that is half
        removed, and a call after a stop finishes the work.  Data of versions that another run
        wrote stays; their folders are returned.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        current = self.versions()
        expired = [v for v in current[:-keep] if v != self.published_version()]
        if expired:
            self._log("_expired", expired)
        left = []
        for version in self._logged("_expired"):
            if version in self._written:
                remove_data(self.spark, self.version_path(version))
                self._written.discard(version)
            else:
                left.append(self.version_path(version))
        rows = [(path, read_if_present(self.spark, self.schema, path)) for path in left]
        return [path for path, found in rows if found is not None and not found.isEmpty()]

    def read(self, version: str | None = None) -> DataFrame:
        """The given or latest committed version, columns in declared order."""
        kept = self.versions()
        version = version or next(reversed(kept), None)
        if version not in kept:
            raise FileNotFoundError(f"no such version, or an expired one, under {self.root}: {version}")
        names = self.spark.createDataFrame([], self.schema).columns
        # Partition columns come back last; restore the declared order.
        return self.spark.read.schema(self.schema).parquet(self.version_path(version)).select(*names)

    def publish(self, view_name: str) -> DataFrame:
        """Point a temporary view at the latest committed version and return it."""
        version = self.latest_version()
        # Logged first: a version that may be read by the view never expires.
        if version is not None and version != self.published_version():
            self._log("_published", [version])
        self.read(version).createOrReplaceTempView(view_name)
        return self.spark.table(view_name)


BATCH = "__batch"
KEYED_COMMIT_SCHEMA = "version STRING, committed_at TIMESTAMP_NTZ, batch_id BIGINT, merged STRING, changes ARRAY<STRING>"


class KeyedTable:
    """A table kept current by writing only the rows of changed keys.

    An upsert stores its keys and their new rows in a folder of its own and commits it;
    the rows of other keys are not written again.  Readers get, for each key, the rows of
    the newest upsert that names it, and never see a half-applied one.  ``merge`` folds all
    stored changes into one set of rows, so reading stays cheap.

    Each commit records the batch id that produced it: replaying a batch that already
    committed does nothing, and replaying one that failed before its commit overwrites
    its own folder.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: tuple[str, ...]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self._names = spark.createDataFrame([], schema).columns
        self._written: set[str] = set()

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _latest(self):
        log = self._log()
        return None if log is None else log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()

    def _log(self) -> DataFrame | None:
        return read_if_present(self.spark, KEYED_COMMIT_SCHEMA, self.commits_path)

    def is_committed(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def last_batch(self) -> int | None:
        log = self._log()
        return None if log is None else log.agg(F.max("batch_id")).first()[0]

    def read(self) -> DataFrame:
        """The newest rows of every key."""
        latest = self._latest()
        merged = self._stored([latest["merged"]] if latest and latest["merged"] else [], self.schema)
        if latest is None or not latest["changes"]:
            return merged
        keys = self._stored([f"{folder}/keys" for folder in latest["changes"]], self._key_schema())
        newest = keys.groupBy(*self.keys).agg(F.max(BATCH).alias(BATCH))
        # Keys that several changes name count once: they are sent once.
        if newest.count() <= FEW_KEYS:
            newest = F.broadcast(newest)
        current = merged.join(newest, self._same(merged, newest), "left_anti")
        # Nothing replaces the rows of the last change; those of earlier ones are looked up.
        *earlier, last = [f"{folder}/rows" for folder in latest["changes"]]
        if earlier:
            changed = self._stored(earlier, f"{self.schema}, {BATCH} BIGINT")
            current = current.unionByName(
                changed.join(newest, self._same(changed, newest) & (changed[BATCH] == newest[BATCH]), "left_semi").select(*self._names)
            )
        return current.unionByName(self._stored([last], self.schema))

    def _stored(self, paths: list[str], schema: str) -> DataFrame:
        empty = self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*empty.columns) if paths else empty

    def _key_schema(self) -> str:
        kinds = dict(self.spark.createDataFrame([], self.schema).dtypes)
        return ", ".join([*[f"{k} {kinds[k]}" for k in self.keys], f"{BATCH} BIGINT"])

    def _same(self, left: DataFrame, right: DataFrame) -> Column:
        return reduce(and_, [left[k].eqNullSafe(right[k]) for k in self.keys])

    def upsert(self, changed_keys: DataFrame, rows: DataFrame, batch_id: int, *, only_changed: bool = False) -> None:
        """Replace all rows whose key is in ``changed_keys`` by the rows of ``rows``
        with those keys (keys compare NULL-safely).

        With ``only_changed`` the caller vouches that ``rows`` has no other keys, so they are
        written as they come, without being looked up again."""
        if self.is_committed(batch_id):
            return
        keys = changed_keys.select(*self.keys).distinct()
        fresh = (rows if only_changed else rows.join(keys, self._same(rows, keys), "left_semi")).select(*self._names)
        latest = self._latest()
        folder = f"{self.root}/changes/b{batch_id:012d}"
        if latest is None:
            fresh.write.mode("overwrite").option("compression", CODEC).parquet(folder)
            self._commit(batch_id, folder, [])
        else:
            keys.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{folder}/keys")
            fresh.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").option("compression", CODEC).parquet(f"{folder}/rows")
            self._commit(batch_id, latest["merged"], [*latest["changes"], folder])

    def merge(self) -> None:
        """Fold all changes into one set of rows; what readers get stays the same.

        The old rows stay until ``remove_merged``, so reads that have begun can end.
        A merge that stops before its commit changes nothing.
        """
        latest = self._latest()
        if latest is None or not latest["changes"]:
            return
        folder = f"{self.root}/merged/{new_version()}"
        self.read().write.option("compression", CODEC).parquet(folder)
        self._commit(latest["batch_id"], folder, [])

    def remove_merged(self) -> None:
        """Remove the data that this object wrote and that readers no longer need."""
        latest = self._latest()
        needed = {latest["merged"], *latest["changes"]} if latest else set()
        for folder in sorted(self._written - needed):
            remove_data(self.spark, folder)
            self._written.discard(folder)

    def _commit(self, batch_id: int, merged: str, changes: list[str]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        commit = self.spark.createDataFrame([(new_version(), now, batch_id, merged, changes)], KEYED_COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        self._written.update([merged, *changes][-1:])
