"""Report transactions: reporting-period bounces plus daily scheduled payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.calendar import (
    calendar_month, date_literal, days_between, iso_week, iso_year_text, ts_literal,
)
from bouncebook.plans.episodes import FLAGGED_COLUMNS
from bouncebook.plans.nsf_events import AMOUNT_TYPE, PAYMENT_TYPES, SCHEDULED_REQUEST, posting_loan

NSF_TYPE, PAYMENT_TYPE = "NSF", "Payment"
ALL_TRANSACTION_COLUMNS = (*FLAGGED_COLUMNS, "pymt_type")
TRANSACTION_COLUMNS = (
    "loan_id", "transaction_id", "ario_transaction_id", "tk_transaction_id", "amount", "posted_date",
    "posted_week", "posted_month", "posted_year", "pymt_type", "first_nsf", "platform_resolved",
    "resolved_date", "time_to_cure", "resolved", "is_nsf", "nsf_source",
)


def daily_loan_payments(ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Scheduled-payment dollars per loan and posting day of the reporting period.

    The ids are the greatest of each id column on its own, as representatives
    of the day's postings.  Aggregation is partial before the shuffle, so a
    loan with many postings costs nothing extra.
    """
    payments = ledger.where(
        F.col("transaction_type").isin(*PAYMENT_TYPES)
        & (F.col("request_type") == SCHEDULED_REQUEST)
        & (F.col("posted_at") >= ts_literal(cfg.report_start))
        & (F.col("debit_amount") > 0)
    )
    return payments.groupBy(posting_loan().alias("loan_id"), F.to_date("posted_at").alias("posted_date")).agg(
        F.sum("debit_amount").cast(AMOUNT_TYPE).alias("amount"),
        F.max("correlation_guid").alias("ario_transaction_id"),
        F.max("tk_transaction_guid").alias("tk_transaction_id"),
    )


def all_transactions(flagged: DataFrame, ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Flagged bounces of the reporting period and one payment row per loan and day.

    The date cut-off applies after flagging, so earlier bounces only serve as
    history for the flags.  Payments are never netted against reversals.
    """
    nsfs = flagged.where(F.col("posted_date") >= date_literal(cfg.report_start)).select(
        *FLAGGED_COLUMNS, F.lit(NSF_TYPE).alias("pymt_type")
    )
    payments = daily_loan_payments(ledger, cfg).select(
        "loan_id",
        "ario_transaction_id",
        "tk_transaction_id",
        "posted_date",
        "amount",
        F.lit(None).cast("boolean").alias("platform_resolved"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_date"),
        F.lit(None).cast("boolean").alias("is_first_nsf"),
        F.lit(None).cast("string").alias("nsf_source"),
        F.lit(PAYMENT_TYPE).alias("pymt_type"),
    )
    return nsfs.unionByName(payments)


def report_transactions(transactions: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The 17 transaction columns of the report.

    ``resolved`` follows three-valued logic: false when the platform did not
    resolve the bounce, NULL when that is unknown or the cure time is missing.
    """
    time_to_cure = days_between(F.col("posted_date"), F.col("resolved_date"))
    return transactions.select(
        "loan_id",
        F.coalesce("tk_transaction_id", "ario_transaction_id").alias("transaction_id"),
        "ario_transaction_id",
        "tk_transaction_id",
        "amount",
        "posted_date",
        iso_week(F.col("posted_date")).alias("posted_week"),
        calendar_month(F.col("posted_date")).alias("posted_month"),
        iso_year_text(F.col("posted_date")).alias("posted_year"),
        "pymt_type",
        F.col("is_first_nsf").alias("first_nsf"),
        "platform_resolved",
        "resolved_date",
        time_to_cure.alias("time_to_cure"),
        (F.col("platform_resolved") & (time_to_cure <= F.lit(cfg.resolution_days))).alias("resolved"),
        (F.col("pymt_type") == NSF_TYPE).alias("is_nsf"),
        "nsf_source",
    )
