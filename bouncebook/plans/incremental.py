"""Incremental refresh of the stored report.

A report row depends only on its loan's bounces, payment legs, snapshot
versions and loan, merchant and sales attributes, and on the portfolio
balance of its day.  Each run fingerprints those inputs per loan (and the
portfolio per day) with order-independent row hashes, compares them with the
fingerprints of the last committed run, and recomputes every row of each loan
whose inputs changed -- all of them, since a late resolution changes the
episode flag of later bounces and a first platform B id removes older rows.
Loans with a row on a day whose portfolio balance changed are recomputed too.

The stored report is a table keyed by loan: a run writes the rows of the
recomputed loans only, and a merge folds stored changes together.  The new fingerprints are written before the
report commit and count as committed only with it, so a run stopped at any
point and started again gives the same result, without duplicates.  On an
empty target the first run recomputes every loan, i.e. it is a full build.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.plans.nsf_events import PAYMENT_TYPES, SCHEDULED_REQUEST, posting_loan
from bouncebook.plans.refresh import REPORT_SCHEMA
from bouncebook.plans.report import REPORT_COLUMNS, ReportPipeline
from bouncebook.sources.store import FEW_KEYS, KeyedTable, stored_stage
from bouncebook.sources.tables import Sources, load_sources

FINGERPRINT_SCHEMA = "loan_id STRING, input STRING, row_hash DECIMAL(38,0), row_count BIGINT"
DAY_FINGERPRINT_SCHEMA = "posted_date DATE, row_hash DECIMAL(38,0), row_count BIGINT"


def row_hash(df: DataFrame) -> Column:
    """Hash of a row; which values are NULL counts too, as xxhash64 itself skips them."""
    missing = F.array(*[F.col(c).isNull() for c in df.columns])
    return F.xxhash64(*[F.col(c) for c in df.columns], missing).cast("decimal(20,0)")


def _per_loan(df: DataFrame, loan: Column, name: str) -> DataFrame:
    return df.select(loan.alias("loan_id"), row_hash(df).alias("__h")).groupBy("loan_id").agg(
        F.sum("__h").cast("decimal(38,0)").alias("row_hash"), F.count(F.lit(1)).alias("row_count")
    ).withColumn("input", F.lit(name)).select("loan_id", "input", "row_hash", "row_count")


def loan_fingerprints(pipeline: ReportPipeline) -> DataFrame:
    """Order-independent hash of every input a loan's report rows depend on."""
    s, cfg = pipeline.sources, pipeline.cfg
    payments = s.ledger.where(
        F.col("transaction_type").isin(*PAYMENT_TYPES) & (F.col("request_type") == SCHEDULED_REQUEST)
    )
    parts = [
        _per_loan(pipeline.nsf_events, F.col("loan_id"), "bounces"),
        _per_loan(payments, posting_loan(), "payments"),
        _per_loan(s.loan_snapshots, F.col("driven_ubl_guid"), "snapshots"),
        _per_loan(pipeline.loan_attributes, F.col("loan_id"), "loan_attributes"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def day_fingerprints(pipeline: ReportPipeline) -> DataFrame:
    days = pipeline.portfolio_by_day
    return days.select("posted_date", row_hash(days).alias("__h")).groupBy("posted_date").agg(
        F.sum("__h").cast("decimal(38,0)").alias("row_hash"), F.count(F.lit(1)).alias("row_count")
    )


def _changed(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose fingerprint differs or exists on one side only (NULL keys compare equal)."""
    n = new.select(*[F.col(k).alias(f"new_{k}") for k in keys], F.struct("row_hash", "row_count").alias("new_fp"))
    o = old.select(*[F.col(k).alias(f"old_{k}") for k in keys], F.struct("row_hash", "row_count").alias("old_fp"))
    both = n.join(o, [F.col(f"new_{k}").eqNullSafe(F.col(f"old_{k}")) for k in keys], "full")
    return both.where(~F.col("new_fp").eqNullSafe(F.col("old_fp"))).select(
        *[F.coalesce(F.col(f"new_{k}"), F.col(f"old_{k}")).alias(k) for k in keys]
    )


def of_loans(rows: DataFrame, loans: DataFrame) -> DataFrame:
    """The rows of the given distinct ``loans`` (NULL is one loan).

    A plain join on the loan, unlike a NULL-safe one, leaves rows that are partitioned by loan where they are.
    """
    null_too = not loans.where(F.col("loan_id").isNull()).isEmpty()
    named = loans.where(F.col("loan_id").isNotNull()).withColumn("__chosen", F.lit(True))
    chosen = F.coalesce("__chosen", F.col("loan_id").isNull() & F.lit(null_too))
    return rows.join(named, "loan_id", "left").where(chosen).drop("__chosen")


class IncrementalReport:
    """The stored report kept current by per-loan recomputation."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.root = target.rstrip("/")
        self.table = KeyedTable(spark, f"{self.root}/nsf_report", REPORT_SCHEMA, ("loan_id",))

    def _fingerprint_path(self, batch_id: int, kind: str) -> str:
        return f"{self.root}/fingerprints/b{batch_id:012d}/{kind}"

    def _previous(self, batch_id: int | None):
        if batch_id is None:
            return (self.spark.createDataFrame([], FINGERPRINT_SCHEMA),
                    self.spark.createDataFrame([], DAY_FINGERPRINT_SCHEMA))
        return (self.spark.read.schema(FINGERPRINT_SCHEMA).parquet(self._fingerprint_path(batch_id, "loans")),
                self.spark.read.schema(DAY_FINGERPRINT_SCHEMA).parquet(self._fingerprint_path(batch_id, "days")))

    def refresh(self, sources: str | Mapping[str, str] | Sources, cfg: ReportConfig | None = None) -> int:
        """Bring the stored report up to date with ``sources``; returns the run's batch id.

        A few changed loans are sent to the ledger, so only their postings are summed.  With very
        many, moving the ledger to meet them would cost more than building the report, whose
        finished rows already lie together by loan; they are chosen there.
        """
        cfg = cfg or ReportConfig()
        last = self.table.last_batch()
        batch_id = 0 if last is None else last + 1
        full = ReportPipeline(sources if isinstance(sources, Sources) else load_sources(self.spark, sources), cfg, materialize=True)
        loans_now, days_now = loan_fingerprints(full), day_fingerprints(full)
        loans_before, days_before = self._previous(last)

        # Fingerprints of this run, committed together with the report below.
        loans_now.write.mode("overwrite").parquet(self._fingerprint_path(batch_id, "loans"))
        days_now.write.mode("overwrite").parquet(self._fingerprint_path(batch_id, "days"))
        loans_now = self.spark.read.schema(FINGERPRINT_SCHEMA).parquet(self._fingerprint_path(batch_id, "loans"))
        days_now = self.spark.read.schema(DAY_FINGERPRINT_SCHEMA).parquet(self._fingerprint_path(batch_id, "days"))

        changed_loans = _changed(loans_now, loans_before, ["loan_id", "input"]).select("loan_id")
        changed_days = _changed(days_now, days_before, ["posted_date"])
        if last is not None:
            # The calendar bounds the days, so they are sent to the rows.
            on_changed_days = self.table.read().join(F.broadcast(changed_days), on="posted_date", how="left_semi")
            changed_loans = changed_loans.unionByName(on_changed_days.select("loan_id"))
        changed_loans = stored_stage(changed_loans.distinct())
        if last is None:
            rows = full.report
        elif changed_loans.count() <= FEW_KEYS:
            scoped = ReportPipeline(full.sources, cfg, only_loans=F.broadcast(changed_loans), materialize=True)
            scoped.nsf_events = full.nsf_events
            rows = scoped.report
        else:
            rows = of_loans(full.report, changed_loans)
        self.table.upsert(changed_loans, rows.select(*REPORT_COLUMNS), batch_id, only_changed=True)
        return batch_id

    def read(self) -> DataFrame:
        return self.table.read().select(*REPORT_COLUMNS)
