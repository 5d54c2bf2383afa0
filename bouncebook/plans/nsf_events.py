"""Bounced payments (NSFs) of both servicing platforms.

Platform A records a bounce as a charge whose money transfer is reversed on the
ledger; platform B records it directly, with resolution details in a separate
table.  Both are brought to one nine-column schema and appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.calendar import day_of, ts_literal
from bouncebook.operators.top1 import top1
from bouncebook.sources.store import FEW_KEYS

# Ledger vocabulary the report relies on (exact text, case counts).
REVERSAL_TYPE = "Reversal"
PAYMENT_TYPES = ("Principal Paid", "Interest Paid")
SCHEDULED_REQUEST = "normal_payments"
RESOLVED_STATE = "RESOLVED"
PLATFORM_A_SOURCE = "Ario"
PLATFORM_B_SOURCE = "Turnkey"

NSF_COLUMNS = (
    "loan_id", "ario_transaction_id", "tk_transaction_id", "posted_date", "amount",
    "platform_resolved", "description", "resolved_date", "nsf_source",
)
AMOUNT_TYPE = "decimal(28,2)"


def posting_loan() -> Column:
    """The loan of a ledger posting: ``loan_guid``, else the fallback ``correlation_id``."""
    return F.coalesce(F.col("loan_guid"), F.col("correlation_id"))


def reversal_legs(ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Ledger legs that reverse a scheduled payment inside the history window."""
    return ledger.where(
        (F.col("transaction_type") == REVERSAL_TYPE)
        & (F.col("request_type") == SCHEDULED_REQUEST)
        & (F.col("posted_at") >= ts_literal(cfg.history_start))
        & (F.col("debit_amount") > 0)
    )


def transfer_reversal_totals(ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Reversed amount and number of legs per money transfer."""
    return reversal_legs(ledger, cfg).groupBy("money_transfer_id").agg(
        F.sum("debit_amount").alias("amount"), F.count(F.lit(1)).alias("leg_count")
    )


def history_charges_a(charges_a: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Platform A charges created strictly after the start of the history window."""
    return charges_a.where(F.col("created_at") > ts_literal(cfg.history_start))


def platform_a_nsfs(charges_a: DataFrame, ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Platform A bounces: charges matched to the reversal legs of their transfer.

    Every leg of a matched transfer gives a candidate carrying the transfer's
    total reversed amount; one candidate is kept per ``ario_transaction_id``
    (all NULL ids together), the one posted first.
    """
    legs = reversal_legs(ledger, cfg).select(
        "money_transfer_id",
        posting_loan().alias("loan_id"),
        F.col("correlation_guid").alias("ario_transaction_id"),
        F.col("tk_transaction_guid").alias("tk_transaction_id"),
        day_of(F.col("posted_at")).alias("posted_date"),
        # Window sum instead of aggregate + join: the legs are shuffled once by transfer.
        F.sum("debit_amount").over(Window.partitionBy("money_transfer_id")).alias("amount"),
    )
    charges = history_charges_a(charges_a, cfg).select(
        "money_transfer_id",
        F.col("state").eqNullSafe(RESOLVED_STATE).alias("platform_resolved"),
        "description",
        "updated_at",
    )
    candidates = charges.join(legs, on="money_transfer_id", how="inner").select(
        "loan_id",
        "ario_transaction_id",
        "tk_transaction_id",
        "posted_date",
        F.col("amount").cast(AMOUNT_TYPE).alias("amount"),
        "platform_resolved",
        "description",
        F.when(F.col("platform_resolved"), F.col("updated_at")).alias("resolved_date"),
        F.lit(PLATFORM_A_SOURCE).alias("nsf_source"),
    )
    return top1(
        candidates,
        ["ario_transaction_id"],
        [F.col("posted_date").asc_nulls_last(), F.col("loan_id").asc_nulls_last(),
         F.col("tk_transaction_id").asc_nulls_last(), F.col("resolved_date").asc_nulls_last(),
         F.col("description").asc_nulls_last()],
    )


def history_charges_b(charges_b: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Platform B charges created strictly after the start of the history window."""
    return charges_b.where(F.col("created_at") > ts_literal(cfg.history_start))


def detail_resolutions(charge_details_b: DataFrame) -> DataFrame:
    """Latest resolution time per platform B bounce (``updated_date`` stands in for a
    missing ``resolved_date``)."""
    return charge_details_b.groupBy(F.col("nsf_transaction_guid").alias("transaction_guid")).agg(
        F.max(F.coalesce("resolved_date", "updated_date")).alias("detail_resolved_date")
    )


def platform_b_postings(ledger: DataFrame) -> DataFrame:
    """The ids of platform B postings: all that platform B bounces need of the ledger."""
    return ledger.where(F.col("tk_transaction_guid").isNotNull()).select("tk_transaction_guid", "correlation_guid")


def ledger_ids_of_platform_b(ledger: DataFrame, transactions: DataFrame, few: bool = False) -> DataFrame:
    """Greatest platform A id posted on the ledger for each of the given platform B transactions.

    The ledger's platform B postings are first narrowed to the bounced
    transactions (a semi-join), so only their few legs are shuffled and aggregated.
    With ``few`` transactions their ids are sent to the ledger; otherwise its postings move,
    unless Spark finds the ids small or pushes a runtime Bloom filter into the ledger scan.
    """
    wanted = transactions.select("transaction_guid").distinct()
    wanted = F.broadcast(wanted) if few else wanted
    legs = ledger.where(F.col("tk_transaction_guid").isNotNull()).join(
        wanted, F.col("tk_transaction_guid") == wanted["transaction_guid"], "left_semi"
    )
    return legs.groupBy(F.col("tk_transaction_guid").alias("transaction_guid")).agg(
        F.max("correlation_guid").alias("ario_transaction_id")
    )


def platform_b_nsfs(
    charges_b: DataFrame, charge_details_b: DataFrame, ledger: DataFrame, cfg: ReportConfig, few: bool = False
) -> DataFrame:
    """Platform B bounces: one per transaction, from its earliest effective row.

    With ``few`` charges their ids are sent to the ledger, so its postings need not move."""
    first = top1(
        history_charges_b(charges_b, cfg),
        ["transaction_guid"],
        [F.col("effective_date").asc_nulls_last(), F.col("created_at").asc_nulls_last(),
         F.col("effective_amount").asc_nulls_last(), F.col("driven_loan_guid").asc_nulls_last(),
         F.col("is_nsf_resolved").asc_nulls_last(), F.col("description").asc_nulls_last()],
    )
    joined = first.join(detail_resolutions(charge_details_b), on="transaction_guid", how="left").join(
        ledger_ids_of_platform_b(ledger, first, few), on="transaction_guid", how="left"
    )
    return joined.select(
        F.col("driven_loan_guid").alias("loan_id"),
        "ario_transaction_id",
        F.col("transaction_guid").alias("tk_transaction_id"),
        F.col("effective_date").alias("posted_date"),
        F.col("effective_amount").cast(AMOUNT_TYPE).alias("amount"),
        F.col("is_nsf_resolved").alias("platform_resolved"),
        "description",
        F.when(F.col("is_nsf_resolved"), F.col("detail_resolved_date")).alias("resolved_date"),
        F.lit(PLATFORM_B_SOURCE).alias("nsf_source"),
    )


def nsf_events(
    charges_a: DataFrame, charges_b: DataFrame, charge_details_b: DataFrame, ledger: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """Bounces of both platforms in one schema (no deduplication across platforms)."""
    return platform_a_nsfs(charges_a, ledger, cfg).select(*NSF_COLUMNS).unionByName(
        platform_b_nsfs(charges_b, charge_details_b, ledger, cfg, few=charges_b.count() <= FEW_KEYS).select(*NSF_COLUMNS)
    )


def unmatched_charges_a(charges_a: DataFrame, ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Platform A charges of the history window without any qualifying reversal leg.

    These never become bounces; they are kept aside for reconciliation.
    """
    legs = reversal_legs(ledger, cfg).select("money_transfer_id")
    return history_charges_a(charges_a, cfg).join(legs, on="money_transfer_id", how="left_anti").select(
        "money_transfer_id", "state", "amount", "created_at"
    )


def unmatched_charges_b(charges_b: DataFrame, ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Platform B transactions of the history window that never reached the ledger."""
    charges = history_charges_b(charges_b, cfg).where(F.col("transaction_guid").isNotNull())
    counted = charges.groupBy("transaction_guid").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("effective_date").alias("earliest_effective_date")
    )
    # Only ledger postings of these transactions matter: narrow the ledger with a
    # semi-join before the anti-join.
    posted = (
        ledger.where(F.col("tk_transaction_guid").isNotNull())
        .join(counted.select("transaction_guid"), F.col("tk_transaction_guid") == F.col("transaction_guid"),
              "left_semi")
        .select(F.col("tk_transaction_guid").alias("transaction_guid"))
        .distinct()
    )
    return counted.join(posted, on="transaction_guid", how="left_anti")
