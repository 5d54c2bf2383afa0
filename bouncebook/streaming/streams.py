"""Structured Streaming jobs over arriving source files.

Every job reads its sources with ``readStream`` (new Parquet files under each
source location), keeps its progress in a checkpoint and writes a result table
that readers can query at any time.

* Aggregations (daily payments, weekly ledger totals) use Spark's streaming
  aggregation state.  No watermark is set: a posting may arrive weeks late and
  must still be folded into its day, so the state keeps one entry per output
  row, the same size as the result itself.
* Bounce detection needs joins and a top-1 choice whose inputs may arrive in
  any order.  Each micro-batch stores the arrived rows in a per-batch folder,
  bucketed by the key later lookups use, finds the keys the batch can change,
  reads back only those keys' buckets, recomputes exactly those keys with the
  batch functions and replaces them in the result.  A replayed batch
  overwrites its own folder and commit, so a restart neither loses nor
  duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.calendar import iso_week, iso_year_text, ts_literal
from bouncebook.functions.arith import ratio, sum_if
from bouncebook.plans import nsf_events as events
from bouncebook.plans.transactions import daily_loan_payments
from bouncebook.sources.schemas import SOURCE_SCHEMAS
from bouncebook.sources.store import KeyedTable, read_if_present

NSF_SCHEMA = (
    "loan_id STRING, ario_transaction_id STRING, tk_transaction_id STRING, posted_date DATE, "
    "amount DECIMAL(28,2), platform_resolved BOOLEAN, description STRING, resolved_date TIMESTAMP_NTZ, "
    "nsf_source STRING"
)
DAILY_PAYMENTS_SCHEMA = (
    "loan_id STRING, posted_date DATE, amount DECIMAL(28,2), ario_transaction_id STRING, tk_transaction_id STRING"
)
WEEKLY_TOTALS_SCHEMA = (
    "posted_year STRING, posted_week INT, payment_amount DECIMAL(38,2), reversal_amount DECIMAL(38,2), "
    "reversal_share DOUBLE"
)


def source_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    """New files of one source as a stream, with the source's declared schema.

    ``location`` is a folder of Parquet files; a single ``.parquet`` file is
    watched through a glob on its own name.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = location.rstrip("/")
    if path.endswith(".parquet"):
        parent = path.rsplit("/", 1)[0]
        return reader.option("basePath", parent).parquet(f"{path[:-1]}[{path[-1]}]")
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamSettings:
    """Where a streaming job keeps its state and result, and how many new files of
    each source one micro-batch takes (``None``: all that have arrived)."""

    root: str
    max_files_per_trigger: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def arrived(self, name: str) -> str:
        return f"{self.root}/arrived/{name}"


def _run(query_writer, settings: StreamSettings) -> None:
    query = query_writer.option("checkpointLocation", settings.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream carrying the rows of several sources, each as a struct column."""
    tagged = [
        df.select(F.lit(name).alias("__source"), F.struct(*df.columns).alias(name))
        for name, df in streams.items()
    ]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


ARRIVAL_BUCKETS = 64


def _key_bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(ARRIVAL_BUCKETS)).cast("int")


def append_arrived(rows: DataFrame, name: str, key: str, batch_id: int, settings: StreamSettings) -> None:
    """Store a batch's rows of one source, bucketed by ``key`` so later lookups of a
    few keys read only their buckets.  A replayed batch overwrites its own folder.

    Rows are brought together by bucket first, or every task would write a small file for each;
    Spark splits a bucket that grows too large for one task."""
    bucketed = rows.withColumn("__bucket", _key_bucket(key)).hint("rebalance", F.col("__bucket"))
    bucketed.write.mode("overwrite").partitionBy("__bucket").parquet(f"{settings.arrived(name)}/batch={batch_id}")


def arrived_for(spark: SparkSession, name: str, schema: str, key: str, keys: DataFrame,
                settings: StreamSettings, nulls: bool = False) -> DataFrame:
    """All arrived rows of one source whose ``key`` is among ``keys`` (one column).

    A NULL key finds nothing, or with ``nulls`` the rows without a key."""
    wanted = keys.select(F.col(keys.columns[0]).alias("__key")).distinct()
    if not nulls:
        wanted = wanted.where(F.col("__key").isNotNull())
    buckets = sorted(r[0] for r in wanted.select(_key_bucket("__key")).distinct().collect())
    columns = spark.createDataFrame([], schema).columns
    if not buckets:
        return spark.createDataFrame([], schema)
    pattern = f"{settings.arrived(name)}/batch=*/__bucket={{{','.join(str(b) for b in buckets)}}}"
    found = read_if_present(spark, schema, pattern)
    if found is None:
        return spark.createDataFrame([], schema)
    found = found.select(*columns)
    return found.join(wanted, found[key].eqNullSafe(wanted["__key"]), "left_semi")


def foreach_batch(spark: SparkSession, streams: dict[str, DataFrame], settings: StreamSettings,
                   handle: Callable[[DataFrame, int], None]) -> None:
    union = _tagged_union(streams)
    _run(union.writeStream.foreachBatch(lambda batch, batch_id: handle(batch.persist(), batch_id)), settings)


def platform_a_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    return KeyedTable(spark, f"{settings.root}/result", NSF_SCHEMA, ("ario_transaction_id",))


def stream_platform_a_nsfs(
    spark: SparkSession, charges_a: str, ledger: str, settings: StreamSettings, cfg: ReportConfig | None = None,
) -> DataFrame:
    """Keep platform A bounces current while charges and ledger legs arrive; returns the result.

    A batch can change the bounces of the transfers it touches and, through
    them, the rows of every platform A id those transfers carry; those ids are
    recomputed from all arrived rows (a NULL id is one group, as in the batch
    job).
    """
    cfg = cfg or ReportConfig()
    table = platform_a_table(spark, settings)
    streams = {
        "charges_a": events.history_charges_a(source_stream(spark, charges_a, "charges_a",
                                                            settings.max_files_per_trigger), cfg),
        "ledger": events.reversal_legs(source_stream(spark, ledger, "ledger", settings.max_files_per_trigger), cfg),
    }

    leg_ids = "money_transfer_id STRING, correlation_guid STRING"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_charges = batch.where(F.col("__source") == "charges_a").select("charges_a.*")
        new_legs = batch.where(F.col("__source") == "ledger").select("ledger.*")
        append_arrived(new_charges, "charges_a", "money_transfer_id", batch_id, settings)
        append_arrived(new_legs, "ledger", "money_transfer_id", batch_id, settings)
        # Legs indexed by platform A id, to find every transfer that shares an id.
        append_arrived(new_legs.select("money_transfer_id", "correlation_guid"), "leg_ids", "correlation_guid",
                        batch_id, settings)
        transfers = new_charges.select("money_transfer_id").unionByName(new_legs.select("money_transfer_id"))
        touched_legs = arrived_for(spark, "ledger", SOURCE_SCHEMAS["ledger"], "money_transfer_id", transfers,
                                    settings)
        ids = touched_legs.select(F.col("correlation_guid").alias("ario_transaction_id")).distinct().persist()
        id_legs = arrived_for(spark, "leg_ids", leg_ids, "correlation_guid", ids, settings)
        if ids.where(F.col("ario_transaction_id").isNull()).limit(1).count():
            # All legs without an id form one group: include every such leg.
            id_legs = id_legs.unionByName(
                spark.read.schema(leg_ids).parquet(f"{settings.arrived('leg_ids')}/batch=*/__bucket=*")
                .select("money_transfer_id", "correlation_guid").where(F.col("correlation_guid").isNull())
            )
        id_transfers = id_legs.select("money_transfer_id").distinct()
        rows = events.platform_a_nsfs(
            arrived_for(spark, "charges_a", SOURCE_SCHEMAS["charges_a"], "money_transfer_id", id_transfers,
                         settings),
            arrived_for(spark, "ledger", SOURCE_SCHEMAS["ledger"], "money_transfer_id", id_transfers, settings),
            cfg,
        )
        table.upsert(ids, rows, batch_id)
        ids.unpersist()
        batch.unpersist()

    foreach_batch(spark, streams, settings, handle)
    return table.read()


def platform_b_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    return KeyedTable(spark, f"{settings.root}/result", NSF_SCHEMA, ("tk_transaction_id",))


def stream_platform_b_nsfs(
    spark: SparkSession, charges_b: str, charge_details_b: str, ledger: str, settings: StreamSettings,
    cfg: ReportConfig | None = None,
) -> DataFrame:
    """Keep platform B bounces current while charges, detail rows and ledger rows arrive.

    A batch changes at most the transactions it mentions: a restated charge,
    a late detail row or a late ledger row of a transaction; those are
    recomputed from all arrived rows.
    """
    cfg = cfg or ReportConfig()
    table = platform_b_table(spark, settings)
    mf = settings.max_files_per_trigger
    streams = {
        "charges_b": events.history_charges_b(source_stream(spark, charges_b, "charges_b", mf), cfg),
        "charge_details_b": source_stream(spark, charge_details_b, "charge_details_b", mf),
        "ledger": events.platform_b_postings(source_stream(spark, ledger, "ledger", mf)),
    }

    keys = {"charges_b": "transaction_guid", "charge_details_b": "nsf_transaction_guid",
            "ledger": "tk_transaction_guid"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = {name: batch.where(F.col("__source") == name).select(f"{name}.*") for name in streams}
        for name, key in keys.items():
            append_arrived(new[name], name, key, batch_id, settings)
        guids = (
            new["charges_b"].select("transaction_guid")
            .unionByName(new["charge_details_b"].select(F.col("nsf_transaction_guid").alias("transaction_guid")))
            .unionByName(new["ledger"].select(F.col("tk_transaction_guid").alias("transaction_guid")))
            .where(F.col("transaction_guid").isNotNull())
            .distinct()
            .persist()
        )
        arrived = {name: arrived_for(spark, name, SOURCE_SCHEMAS[name], key, guids, settings)
                   for name, key in keys.items()}
        rows = events.platform_b_nsfs(arrived["charges_b"], arrived["charge_details_b"], arrived["ledger"], cfg)
        table.upsert(guids.select(F.col("transaction_guid").alias("tk_transaction_id")), rows, batch_id)
        guids.unpersist()
        batch.unpersist()

    foreach_batch(spark, streams, settings, handle)
    return table.read()


def _upsert_updates(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    def handle(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        table.upsert(updates.select(*table.keys), updates, batch_id)
        updates.unpersist()

    return handle


def daily_payments_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    return KeyedTable(spark, f"{settings.root}/result", DAILY_PAYMENTS_SCHEMA, ("loan_id", "posted_date"))


def stream_daily_loan_payments(
    spark: SparkSession, ledger: str, settings: StreamSettings, cfg: ReportConfig | None = None,
) -> DataFrame:
    """Per loan and day payment totals kept current from the ledger stream.

    A streaming aggregation in update mode emits, per micro-batch, the new
    totals of every (loan, day) it touched, which replace the stored rows.
    """
    cfg = cfg or ReportConfig()
    table = daily_payments_table(spark, settings)
    stream = source_stream(spark, ledger, "ledger", settings.max_files_per_trigger)
    totals = daily_loan_payments(stream, cfg).select(*spark.createDataFrame([], DAILY_PAYMENTS_SCHEMA).columns)
    _run(totals.writeStream.outputMode("update").foreachBatch(_upsert_updates(table)), settings)
    return table.read()


def weekly_totals_table(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    return KeyedTable(spark, f"{settings.root}/result", WEEKLY_TOTALS_SCHEMA, ("posted_year", "posted_week"))


def stream_weekly_ledger_totals(
    spark: SparkSession, ledger: str, settings: StreamSettings, cfg: ReportConfig | None = None,
) -> DataFrame:
    """Weekly collected and reversed ledger dollars from the ledger stream."""
    cfg = cfg or ReportConfig()
    table = weekly_totals_table(spark, settings)
    rows = source_stream(spark, ledger, "ledger", settings.max_files_per_trigger).where(
        (F.col("request_type") == events.SCHEDULED_REQUEST)
        & (F.col("debit_amount") > 0)
        & (F.col("posted_at") >= ts_literal(cfg.report_start))
    )
    day = F.to_date("posted_at")
    weekly = rows.groupBy(iso_year_text(day).alias("posted_year"), iso_week(day).alias("posted_week")).agg(
        sum_if(F.col("transaction_type").isin(*events.PAYMENT_TYPES), F.col("debit_amount"))
        .cast("decimal(38,2)").alias("payment_amount"),
        sum_if(F.col("transaction_type") == events.REVERSAL_TYPE, F.col("debit_amount"))
        .cast("decimal(38,2)").alias("reversal_amount"),
    ).withColumn("reversal_share", ratio(F.col("reversal_amount"), F.col("payment_amount")))
    _run(weekly.writeStream.outputMode("update").foreachBatch(_upsert_updates(table)), settings)
    return table.read()
