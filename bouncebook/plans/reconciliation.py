"""Monthly control that accounts for every reversed ledger dollar."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.calendar import ts_literal
from bouncebook.plans.nsf_events import history_charges_a, history_charges_b, reversal_legs
from bouncebook.plans.rates import SUM_TYPE

_LEG_IDS = ("money_transfer_id", "correlation_guid", "tk_transaction_guid")


def reversal_reconciliation(
    ledger: DataFrame, bounces: DataFrame, superseded: DataFrame, charges_a: DataFrame, charges_b: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """Reversal legs of the reporting period per month and outcome.

    Each leg gets the first outcome that applies: ``reported`` (one of
    ``bounces``, the report's bounced rows, carries its platform B or A id), ``superseded``
    (its bounce was dropped when the loan moved to platform B), ``no_charge``
    (neither platform has a charge for it in the history window) or
    ``unexplained``.  Every leg counts once, so a month's outcomes add up to all its legs.

    Legs are summed per month and ids first.  They are matched with sets of distinct
    ids, which never multiply them; legs without an id are spread over the tasks.
    """
    legs = reversal_legs(ledger, cfg).where(F.col("posted_at") >= ts_literal(cfg.report_start))
    found = legs.groupBy(F.to_date(F.trunc(F.to_date("posted_at"), "month")).alias("month"), *_LEG_IDS).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("debit_amount").alias("dollars")
    )
    tests = [
        ("reported_b", "tk_transaction_guid", bounces, "tk_transaction_id"),
        ("reported_a", "correlation_guid", bounces, "ario_transaction_id"),
        ("superseded", "correlation_guid", superseded, "ario_transaction_id"),
        ("charged_a", "money_transfer_id", history_charges_a(charges_a, cfg), "money_transfer_id"),
        ("charged_b", "tk_transaction_guid", history_charges_b(charges_b, cfg), "transaction_guid"),
    ]
    found = reduce(lambda rows, test: _flagged(rows, *test), tests, found)
    outcome = (
        F.when(F.col("reported_b") | F.col("reported_a"), F.lit("reported"))
        .when(F.col("superseded"), F.lit("superseded"))
        .when(~F.col("charged_a") & ~F.col("charged_b"), F.lit("no_charge"))
        .otherwise(F.lit("unexplained"))
    )
    return found.groupBy("month", outcome.alias("outcome")).agg(
        F.sum("legs").alias("leg_count"), F.sum("dollars").cast(SUM_TYPE).alias("leg_amount")
    )


def _flagged(rows: DataFrame, flag: str, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """``rows`` with whether ``key`` is among the non-NULL values of ``other_key``."""
    ids = others.where(F.col(other_key).isNotNull()).select(F.struct(F.lit(0).alias("at"), F.col(other_key).alias("id")).alias("__id"), F.lit(True).alias(flag)).distinct()
    return rows.withColumn("__id", _spread(F.col(key))).join(ids, "__id", "left").drop("__id").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _spread(key: Column) -> Column:
    """A join key that matches (0, id); NULLs match nothing and go to many tasks instead of one."""
    return F.when(key.isNotNull(), F.struct(F.lit(0).alias("at"), key.alias("id"))).otherwise(
        F.struct((F.lit(1) + F.pmod(F.xxhash64(*_LEG_IDS), F.lit(10_000)).cast("int")).alias("at"), F.lit("").alias("id"))
    )
