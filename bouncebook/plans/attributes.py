"""Point-in-time loan, merchant and portfolio attributes of report transactions.

Snapshots are looked up once per distinct loan and day rather than once per
transaction, and every dimension is reduced to one row per key first, so the
enrichment never multiplies transaction rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.arith import ratio
from bouncebook.functions.bands import (
    age_bucket, balance_bucket, fico_bucket, origination_amount_bucket, sales_bucket, term_bucket,
)
from bouncebook.functions.documents import monthly_sales, province
from bouncebook.operators.asof import latest_at_or_before
from bouncebook.operators.intervals import covering_intervals, weekly_cover
from bouncebook.operators.top1 import top1
from bouncebook.plans.episodes import snapshot_pick

SNAPSHOT_COLUMNS = (
    "dpd", "account_status", "total_nsfs", "provision_rate", "arrears_balance", "outstanding_balance",
    "outstanding_principal", "percentage_paid", "fico", "fico_bucket", "balance_bucket", "loan_age_days",
    "age_bucket",
)
LOAN_COLUMNS = (
    "merchant_guid", "loan_deposited_at", "repayment_schedule", "loan_term_length", "loan_amount",
    "risk_group_combined", "avg_monthly_sales", "industry", "province", "term_quotient", "term_months",
    "term_bucket", "client_type", "sales_bucket", "origination_amount_bucket",
)
PORTFOLIO_COLUMNS = ("portfolio_outstanding",)

# Instalments per year of each repayment schedule (exact text).
PERIODS_PER_YEAR = {"daily": 365, "weekly": 52, "bi-weekly": 26}
EXISTING_CLIENT = 1


def with_snapshots(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``rows`` with the state of their loan in force on their ``posted_date``.

    The version covering the day (a NULL ``dbt_valid_to`` meaning current) with
    the latest ``dbt_updated_at`` wins, a NULL update time ranking latest.  Rows
    without a covering version get NULLs.

    Rows and versions are merged into one table that is partitioned by loan, and the first
    version of a day is handed to the day's rows.  A join would spread them by loan and day, and
    the widened rows would have to move again to meet other attributes of the loan.
    """
    versions = covering_intervals(
        rows.where(F.col("loan_id").isNotNull()).select("loan_id", "posted_date"), "loan_id", "posted_date",
        snapshots.withColumnRenamed("driven_ubl_guid", "loan_id"), "dbt_valid_from", "dbt_valid_to",
        snapshot_pick(), open_ended=True,
    )
    others = [c for c in rows.columns if c not in ("loan_id", "posted_date")]
    merged = rows.select("loan_id", "posted_date", F.lit(True).alias("__is_row"), F.struct(F.lit(0), *others).alias("__row")).unionByName(
        versions.withColumn("__is_row", F.lit(False)), allowMissingColumns=True
    )
    best_first = Window.partitionBy("loan_id", "posted_date").orderBy("__is_row", *snapshot_pick())
    version = F.when(~F.col("__is_row"), F.struct(*[c for c in versions.columns if c not in ("loan_id", "posted_date")]))
    found = merged.repartition("loan_id").withColumn(
        "__version", F.first(version).over(best_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where("__is_row")
    age = F.datediff(F.col("posted_date"), F.to_date("__version.loan_deposited_at"))
    v = lambda name: F.col(f"__version.{name}")
    attributes = {
        "dpd": F.coalesce(v("overridden_dpd"), v("final_delinquency")),
        "account_status": v("account_status"),
        "total_nsfs": v("total_nsfs"),
        "provision_rate": v("provision_rate"),
        "arrears_balance": v("arrears_balance"),
        "outstanding_balance": v("outstanding_balance"),
        "outstanding_principal": v("principal_balance"),
        "percentage_paid": F.lit(1.0) - ratio(v("principal_balance"), v("new_cash")),
        "fico": v("beacon_score"),
        "fico_bucket": fico_bucket(v("beacon_score")),
        "balance_bucket": balance_bucket(v("outstanding_balance")),
        "loan_age_days": age,
        "age_bucket": age_bucket(age),
    }
    return found.select(
        "loan_id", "posted_date", *[F.col(f"__row.{c}").alias(c) for c in others],
        *[value.alias(name) for name, value in attributes.items()],
    )


def merchant_monthly_sales(adjudications: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Declared monthly sales per merchant and decision time of the sales model."""
    return (
        adjudications.where(F.col("target_id") == cfg.sales_target_id)
        .groupBy("merchant_guid", F.col("created_at").alias("adjudication_date"))
        .agg(F.max(monthly_sales(F.col("offer_context"))).alias("avg_monthly_sales"))
    )


def unique_loans(loans: DataFrame) -> DataFrame:
    """One row per loan id (the source promises this; repeats keep one row)."""
    return top1(
        loans.where(F.col("driven_ubl_guid").isNotNull()),
        ["driven_ubl_guid"],
        [F.col("loan_deposited_at").asc_nulls_last(), F.col("merchant_guid").asc_nulls_last(),
         F.col("principal_amount").asc_nulls_last(), F.col("loan_term").asc_nulls_last(),
         F.col("repayment_schedule").asc_nulls_last()],
    )


def sales_at_origination(loans: DataFrame, adjudications: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per loan, the merchant's declared sales from the latest decision at or before the deposit.

    The latest decision wins even when its value is NULL.
    """
    matched = latest_at_or_before(
        loans.select("driven_ubl_guid", "merchant_guid", "loan_deposited_at"),
        merchant_monthly_sales(adjudications, cfg),
        "merchant_guid", "loan_deposited_at", "merchant_guid", "adjudication_date",
        ["avg_monthly_sales"], "adjudication_date",
    )
    return matched.select(
        "driven_ubl_guid", "merchant_guid", "adjudication_date", "avg_monthly_sales",
        sales_bucket(F.col("avg_monthly_sales")).alias("sales_bucket"),
    )


def unique_referential(loan_referential: DataFrame) -> DataFrame:
    """One referential row per loan, preferring one that marks an existing client."""
    return top1(
        loan_referential,
        ["loan_guid"],
        [(F.col("existing_customer") == EXISTING_CLIENT).desc_nulls_last(),
         F.col("risk_group_combined").asc_nulls_last(), F.col("existing_customer").asc_nulls_last()],
    )


def unique_merchants(merchants: DataFrame) -> DataFrame:
    """One row per merchant id."""
    return top1(
        merchants, ["guid"],
        [F.col("macro_industry").asc_nulls_last(), F.col("addresses").asc_nulls_last()],
    )


def merchant_province(merchants: DataFrame) -> DataFrame:
    """Industry and legal province of every merchants row."""
    return merchants.select("guid", F.col("macro_industry").alias("industry"),
                            province(F.col("addresses")).alias("province"))


def term_quotient(schedule) -> F.Column:
    """Instalments per month of a repayment schedule, NULL for other schedules."""
    expr = None
    for name, periods in PERIODS_PER_YEAR.items():
        branch = F.lit(periods / 12)
        expr = F.when(schedule == name, branch) if expr is None else expr.when(schedule == name, branch)
    return expr


def term_months(term, schedule) -> F.Column:
    """Loan term in months, ``term * 12 / periods per year`` (exact at band edges)."""
    expr = None
    for name, periods in PERIODS_PER_YEAR.items():
        branch = term.cast("double") * F.lit(12.0) / F.lit(float(periods))
        expr = F.when(schedule == name, branch) if expr is None else expr.when(schedule == name, branch)
    return expr


def client_type(existing_customer) -> F.Column:
    return F.when(existing_customer == EXISTING_CLIENT, F.lit("Existing")).otherwise(F.lit("New"))


def loan_term_profile(loans: DataFrame, loan_referential: DataFrame) -> DataFrame:
    """Per loans row: term in months with term, size and client bands."""
    existing = (
        loan_referential.groupBy("loan_guid")
        .agg(F.max(F.col("existing_customer") == EXISTING_CLIENT).alias("__existing"))
        .withColumnRenamed("loan_guid", "driven_ubl_guid")
    )
    months = term_months(F.col("loan_term"), F.col("repayment_schedule"))
    return loans.join(existing, on="driven_ubl_guid", how="left").select(
        "driven_ubl_guid",
        "repayment_schedule",
        "loan_term",
        term_quotient(F.col("repayment_schedule")).alias("term_quotient"),
        months.alias("term_months"),
        term_bucket(months).alias("term_bucket"),
        origination_amount_bucket(F.col("principal_amount")).alias("origination_amount_bucket"),
        F.when(F.col("__existing"), F.lit("Existing")).otherwise(F.lit("New")).alias("client_type"),
    )


def loan_attributes(
    loans: DataFrame, loan_referential: DataFrame, merchants: DataFrame, adjudications: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """The 15 loan and merchant columns of the report, one row per loan id.

    Loans absent from ``loans`` still get their referential columns.
    """
    loan_rows = unique_loans(loans)
    sales = sales_at_origination(loan_rows, adjudications, cfg).select("driven_ubl_guid", "avg_monthly_sales")
    merchant = merchant_province(unique_merchants(merchants)).withColumnRenamed("guid", "merchant_guid")
    referential = unique_referential(loan_referential).select(
        F.col("loan_guid").alias("loan_id"), "risk_group_combined", "existing_customer"
    )
    per_loan = (
        loan_rows.join(sales, on="driven_ubl_guid", how="left")
        .join(merchant, on="merchant_guid", how="left")
        .withColumnRenamed("driven_ubl_guid", "loan_id")
        .join(referential, on="loan_id", how="full")
    )
    months = term_months(F.col("loan_term"), F.col("repayment_schedule"))
    return per_loan.select(
        "loan_id",
        "merchant_guid",
        "loan_deposited_at",
        "repayment_schedule",
        F.col("loan_term").cast("int").alias("loan_term_length"),
        F.col("principal_amount").alias("loan_amount"),
        F.col("risk_group_combined").cast("string").alias("risk_group_combined"),
        "avg_monthly_sales",
        "industry",
        "province",
        term_quotient(F.col("repayment_schedule")).alias("term_quotient"),
        months.alias("term_months"),
        term_bucket(months).alias("term_bucket"),
        client_type(F.col("existing_customer")).alias("client_type"),
        sales_bucket(F.col("avg_monthly_sales")).alias("sales_bucket"),
        origination_amount_bucket(F.col("principal_amount")).alias("origination_amount_bucket"),
    )


def portfolio_by_day(portfolio_snapshots: DataFrame) -> DataFrame:
    """Portfolio balance of the week each calendar day falls in.

    For day D the snapshot with the latest ``as_of_date`` in [D, D + 7) wins,
    even when its balance is NULL.  One row per covered day.
    """
    return weekly_cover(portfolio_snapshots, "as_of_date").select(
        "posted_date", "as_of_date", F.col("total_outstanding_balance").alias("portfolio_outstanding")
    )


def loan_snapshot_as_of(snapshots: DataFrame, day) -> DataFrame:
    """Each loan's snapshot version in force at midnight of ``day`` (a DATE column or literal)."""
    from bouncebook.functions.calendar import midnight

    at = midnight(day)
    current = snapshots.where(
        (F.col("dbt_valid_from") <= at) & (F.col("dbt_valid_to").isNull() | (at <= F.col("dbt_valid_to")))
    )
    chosen = top1(current, ["driven_ubl_guid"], snapshot_pick())
    return chosen.select(
        "driven_ubl_guid",
        "state",
        F.coalesce("overridden_dpd", "final_delinquency").alias("dpd"),
        "outstanding_balance",
        F.col("principal_balance").alias("outstanding_principal"),
        (F.lit(1.0) - ratio(F.col("principal_balance"), F.col("new_cash"))).alias("percentage_paid"),
        fico_bucket(F.col("beacon_score")).alias("fico_bucket"),
    )
