"""Payment plans attributed to episode-opening bounces, and plan uptake curves."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.arith import count_if, ratio, sum_if
from bouncebook.functions.calendar import as_of_date, midnight
from bouncebook.operators.curves import curve_from_histogram, offset_histogram
from bouncebook.operators.matching import stable_matching
from bouncebook.operators.top1 import top1
from bouncebook.plans.rates import selected

# Plan types and the category each belongs to.
DEFERRED_TYPES = ("deferred",)
AFTER_CURE_TYPES = ("skip_payment", "reduction", "up_to_50", "51_to_80", "restructured_plan", "frequency_plan")
ANYTIME_TYPES = ("nominal", "covid_recovered")
PLAN_CATEGORIES = {
    "Deferred": ("deferred",),
    "Reduction and skip": ("skip_payment", "reduction", "up_to_50", "51_to_80"),
    "Restructured": ("restructured_plan", "frequency_plan"),
    "Other": ("nominal", "covid_recovered"),
}

BOUNCE_COLUMNS = (
    "loan_id", "transaction_id", "posted_year", "posted_week", "posted_date", "amount", "resolved",
    "resolved_date",
)
PLAN_COLUMNS = ("pp_guid", "plan_start", "plan_end", "plan_type", "time_to_payment_plan", "plan_category")
MATCH_COLUMNS = (*BOUNCE_COLUMNS, *PLAN_COLUMNS)
_BUCKET = "__plan_bucket"


def plan_category(plan_type: Column) -> Column:
    expr = None
    for category, types in PLAN_CATEGORIES.items():
        expr = (F.when if expr is None else expr.when)(plan_type.isin(*types), F.lit(category))
    return expr


def normalized_plans(payment_plans: DataFrame) -> DataFrame:
    """Plans with their id (``guid``, else ``turnkey_guid``) and start and end days; no NULL ids."""
    return payment_plans.select(
        "loan_guid",
        F.coalesce("guid", "turnkey_guid").alias("pp_guid"),
        "plan_type",
        F.to_date("start_date").alias("plan_start"),
        F.to_date("end_date").alias("plan_end"),
    ).where(F.col("pp_guid").isNotNull())


def first_nsfs(report: DataFrame) -> DataFrame:
    """Episode-opening bounces of the report."""
    return report.where(selected(F.col("first_nsf"))).select(*BOUNCE_COLUMNS)


def plan_allowed(plan_type: Column, plan_start: Column, resolved_date: Column) -> Column:
    """Attribution rule by plan type: deferrals must start before the cure, reductions,
    skips and restructurings after it, nominal and recovery plans at any time."""
    start = midnight(plan_start)
    return (
        (plan_type.isin(*DEFERRED_TYPES) & (resolved_date.isNull() | (start < resolved_date)))
        | (plan_type.isin(*AFTER_CURE_TYPES) & resolved_date.isNotNull() & (start > resolved_date))
        | plan_type.isin(*ANYTIME_TYPES)
    )


def candidate_pairs(bounces: DataFrame, plans: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Every (bounce, plan) pair the attribution rules allow, repeats kept.

    A plan qualifies when it belongs to the bounce's loan and starts 0 to
    ``plan_window_days`` days after it.  Plans are bucketed by start day into
    windows as long as the attribution window, so each bounce meets the plans
    of at most two buckets of its loan; a loan with many bounces and plans is
    never compared all against all.
    """
    width = cfg.plan_window_days + 1

    def bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / F.lit(width))

    bounce_side = bounces.where(F.col("loan_id").isNotNull() & F.col("posted_date").isNotNull()).withColumn(
        _BUCKET,
        F.explode(F.sequence(bucket(F.col("posted_date")),
                             bucket(F.date_add(F.col("posted_date"), cfg.plan_window_days)))),
    )
    plan_side = plans.where(F.col("loan_guid").isNotNull() & F.col("plan_start").isNotNull()).select(
        F.col("loan_guid").alias("loan_id"), bucket(F.col("plan_start")).alias(_BUCKET),
        "pp_guid", "plan_start", "plan_end", "plan_type",
    )
    lag_days = F.datediff(F.col("plan_start"), F.col("posted_date"))
    return (
        bounce_side.join(plan_side, on=["loan_id", _BUCKET], how="inner")
        .where(
            (F.col("plan_start") >= F.col("posted_date"))
            & (lag_days <= cfg.plan_window_days)
            & plan_allowed(F.col("plan_type"), F.col("plan_start"), F.col("resolved_date"))
        )
        .drop(_BUCKET)
        .withColumn("time_to_payment_plan", lag_days)
    )


def candidate_plan_pairs(report: DataFrame, payment_plans: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Allowed (bounce, plan) pairs before the one-to-one choice."""
    return candidate_pairs(first_nsfs(report), normalized_plans(payment_plans), cfg).select(
        "transaction_id", "loan_id", "posted_date", "pp_guid", "plan_type", "time_to_payment_plan"
    )


def plan_matches(report: DataFrame, payment_plans: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One-to-one attribution of plans to episode-opening bounces.

    First each plan keeps its latest bounce (then the smallest transaction id);
    then each bounce keeps its earliest remaining plan (then the smallest plan
    id).  A plan that loses in the second step is not offered to another bounce.
    """
    bounces = first_nsfs(report).where(F.col("transaction_id").isNotNull())
    pairs = candidate_pairs(bounces, normalized_plans(payment_plans), cfg)
    per_plan = top1(
        pairs, ["pp_guid"],
        [F.col("posted_date").desc_nulls_last(), F.col("transaction_id").asc_nulls_last(),
         F.col("loan_id").asc_nulls_last(), F.col("amount").asc_nulls_last(),
         F.col("resolved_date").asc_nulls_last(), F.col("plan_start").asc_nulls_last(),
         F.col("plan_type").asc_nulls_last(), F.col("plan_end").asc_nulls_last()],
    )
    per_bounce = top1(
        per_plan, ["transaction_id"],
        [F.col("plan_start").asc_nulls_last(), F.col("pp_guid").asc_nulls_last()],
    )
    return per_bounce.withColumn("plan_category", plan_category(F.col("plan_type"))).select(*MATCH_COLUMNS)


def stable_plan_matches(report: DataFrame, payment_plans: DataFrame, matches: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One-to-one attribution in which a plan that loses its first choice is offered to its next one.

    Plans prefer the latest bounce, bounces the earliest plan (then the smallest id). No allowed
    pair is left in which both would rather have each other. ``reassigned`` marks the pairs that
    ``matches``, the attribution without second choices, doesn't have.
    """
    bounces = first_nsfs(report).where(F.col("transaction_id").isNotNull())
    pairs = top1(
        candidate_pairs(bounces, normalized_plans(payment_plans), cfg), ["transaction_id", "pp_guid"],
        [F.col("posted_date").desc(), F.col("plan_start").asc(), F.col("loan_id").asc()],
    ).select("transaction_id", "pp_guid", "loan_id", "posted_date", "plan_start", "time_to_payment_plan").checkpoint()
    chosen = stable_matching(pairs, "pp_guid", "transaction_id", [-F.unix_date("posted_date")], [F.col("plan_start")])
    first = matches.select("transaction_id", "pp_guid", F.lit(False).alias("reassigned"))
    return pairs.join(chosen, ["transaction_id", "pp_guid"]).join(first, ["transaction_id", "pp_guid"], "left").select(
        *pairs.columns, F.coalesce("reassigned", F.lit(True)).alias("reassigned")
    )


def nsf_payment_plans(report: DataFrame, matches: DataFrame) -> DataFrame:
    """Every episode-opening bounce, with its attributed plan or empty plan columns."""
    matched = matches.select(*MATCH_COLUMNS, F.lit(True).alias("has_pp"))
    types = dict(matches.dtypes)
    unmatched = first_nsfs(report).join(
        matches.select("transaction_id"), on="transaction_id", how="left_anti"
    ).select(
        *BOUNCE_COLUMNS,
        *[F.lit(None).cast(types[c]).alias(c) for c in PLAN_COLUMNS],
        F.lit(False).alias("has_pp"),
    )
    return matched.unionByName(unmatched)


def plan_uptake_curve(
    report: DataFrame,
    nsf_plans: DataFrame,
    selector: Column,
    cfg: ReportConfig,
    months: Iterable[int] = tuple(range(1, 13)),
) -> DataFrame:
    """Cumulative share of selected episode-opening bounces with a plan by day 0..n-1.

    Rates are per cohort year and plan category, against the whole year's
    selected episode-opening bounces; there is no maturity cut-off.
    """
    months = list(months)
    last_day = cfg.plan_curve_days - 1
    denominators = (
        report.where(selected(F.col("first_nsf")) & selected(selector) & F.col("posted_month").isin(*months))
        .groupBy("posted_year")
        .agg(F.sum("amount").alias("year_amount"), F.count("transaction_id").alias("year_count"))
    )
    numerators = nsf_plans.where(selected(selector) & F.month("posted_date").isin(*months))
    with_plan = F.col("plan_start").isNotNull()
    hist = offset_histogram(
        numerators, ["posted_year", "plan_category"], F.col("time_to_payment_plan"), 0, last_day,
        {"plan_amount": sum_if(with_plan, F.col("amount")), "plan_count": count_if(with_plan)},
    )
    curve = curve_from_histogram(hist, ["posted_year", "plan_category"], 0, last_day,
                                 ["plan_amount", "plan_count"], "days_since_nsf")
    # One row per cohort year: bounded by the calendar, safe to broadcast.
    return curve.join(F.broadcast(denominators), on="posted_year", how="left").select(
        "days_since_nsf",
        "posted_year",
        "plan_category",
        ratio(F.col("plan_amount"), F.col("year_amount")).alias("amount_pp_rate"),
        ratio(F.col("plan_count"), F.col("year_count")).alias("count_pp_rate"),
    ).orderBy("days_since_nsf", F.col("posted_year").asc_nulls_first(), F.col("plan_category").asc_nulls_first())


def plan_category_mix(nsf_plans: DataFrame) -> DataFrame:
    """Attributed bounces per cohort year and plan category: count, dollars and lag range."""
    return nsf_plans.where(selected(F.col("has_pp"))).groupBy("posted_year", "plan_category").agg(
        F.count(F.lit(1)).alias("plan_count"),
        F.sum("amount").cast("decimal(38,2)").alias("nsf_amount"),
        F.min("time_to_payment_plan").alias("min_days"),
        F.max("time_to_payment_plan").alias("max_days"),
    )


def plan_outcome_cures(report: DataFrame, matches: DataFrame, as_of: dt.date | None, window_days: int = 60) -> DataFrame:
    """Per cohort year and plan category, the plans not followed by another bounce of the loan.

    A plan is observed once ``window_days`` have passed since its start; it cured the loan if no
    bounce was posted in the days 1 to ``window_days`` after the start. Bounce days and plans meet
    in cells of ``window_days``, so a loan with many bounces is spread over its history.
    """
    day = lambda c: F.datediff(F.col(c), F.lit("1970-01-01"))
    bounced = report.where("is_nsf").select(F.col("loan_id").alias("__loan"), "posted_date").distinct().select("__loan", day("posted_date").alias("__day"))
    bounced = bounced.withColumn("__cell", F.floor(F.col("__day") / window_days))
    start = day("plan_start")
    plans = matches.select("transaction_id", "loan_id", start.alias("__start")).withColumn(
        "__cell", F.explode(F.array(F.floor(F.col("__start") / window_days), F.floor(F.col("__start") / window_days) + 1))
    )
    again = plans.join(bounced, (F.col("loan_id") == F.col("__loan")) & (plans["__cell"] == bounced["__cell"])).where(
        F.col("__day").between(F.col("__start") + 1, F.col("__start") + window_days)
    ).select("transaction_id").distinct().withColumn("__again", F.lit(True))
    observed = selected(F.col("plan_start") < F.date_sub(as_of_date(as_of), window_days))
    return matches.join(again, on="transaction_id", how="left").groupBy("posted_year", "plan_category").agg(
        F.count(F.lit(1)).alias("plan_count"),
        count_if(observed).alias("observed_count"),
        count_if(observed & F.col("__again").isNull()).alias("cured_count"),
    ).withColumn("cured_share", ratio(F.col("cured_count"), F.col("observed_count")))


def unattributed_plans(payment_plans: DataFrame, matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Plans no bounce received, and whether any bounce was eligible for them."""
    plans = top1(
        normalized_plans(payment_plans), ["pp_guid"],
        [F.col("plan_type").asc_nulls_last(), F.col("loan_guid").asc_nulls_last()],
    )
    eligible = candidates.select("pp_guid").distinct().withColumn("had_candidate", F.lit(True))
    return (
        plans.join(matches.select("pp_guid"), on="pp_guid", how="left_anti")
        .join(eligible, on="pp_guid", how="left")
        .select("pp_guid", "loan_guid", "plan_type",
                F.coalesce("had_candidate", F.lit(False)).alias("had_candidate"))
    )
