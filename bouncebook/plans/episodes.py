"""Episode flags: which bounce opens a new delinquency episode.

A bounce opens an episode when it is on the loan's first bounce day, or when
the loan's preceding bounce was cured before it and the loan was neither
closed nor more than ``max_dpd`` days past due at the time.  Once a loan has
platform B bounces its platform A bounces are dropped (the platform migration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.calendar import midnight
from bouncebook.operators.intervals import interval_lookup
from bouncebook.plans.nsf_events import NSF_COLUMNS

FLAGGED_COLUMNS = (*NSF_COLUMNS[:-1], "is_first_nsf", NSF_COLUMNS[-1])

# What flags need of a snapshot version.
FLAG_VERSION_COLUMNS = (
    "driven_ubl_guid", "dbt_valid_from", "dbt_valid_to", "dbt_updated_at", "state", "overridden_dpd", "final_delinquency",
)

# Loan partition keys that keep NULL loans together without a null-safe join.
LOAN_KEY, LOAN_MISSING = "__loan_key", "__loan_missing"
_DAY_KEYS = [LOAN_KEY, LOAN_MISSING, "posted_date"]



def snapshot_pick() -> list:
    """Which covering snapshot version wins: the latest update (NULL ranking latest),
    then fixed tie-breakers so reruns choose the same version."""
    return [
        F.col("dbt_updated_at").desc_nulls_first(),
        F.col("dbt_valid_from").desc_nulls_last(),
        F.col("dbt_valid_to").desc_nulls_first(),
        F.col("state").asc_nulls_last(),
        F.col("final_delinquency").asc_nulls_last(),
    ]


def with_loan_keys(df: DataFrame, loan: str = "loan_id") -> DataFrame:
    return df.withColumn(LOAN_KEY, F.coalesce(F.col(loan), F.lit(""))).withColumn(
        LOAN_MISSING, F.col(loan).isNull()
    )


def flag_states(nsfs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Loan state and days past due in force on each bounce's day.

    Only closed snapshot intervals match; a current (open-ended) version does
    not, so a bounce under the current version is judged without it.
    """
    keys = nsfs.where(F.col("loan_id").isNotNull()).select("loan_id", "posted_date").distinct()
    versions = snapshots.select(*FLAG_VERSION_COLUMNS).withColumnRenamed("driven_ubl_guid", "loan_id")
    found = interval_lookup(
        keys, "loan_id", "posted_date", versions, "dbt_valid_from", "dbt_valid_to", snapshot_pick(),
        open_ended=False,
    )
    return found.select(
        "loan_id", "posted_date", F.col("state").alias("snapshot_state"),
        F.coalesce("overridden_dpd", "final_delinquency").alias("dpd_at_transaction"),
    )


def flag_reasons(nsfs: DataFrame, snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Every bounce with the rule that decided its flag, before the platform drop.

    Adds ``reason``, ``is_first_nsf`` and ``loan_has_platform_b``.

    Bounces of a loan are ordered by day, then platform B id, then platform A
    id (NULLs last); a bounce looks at the resolution of the one before it.
    The ordering is computed per (loan, day) segment -- a small per-segment
    summary hands the last resolution of each day to the next bounce day -- so
    a loan with a very long bounce history is spread over many tasks instead
    of one.
    """
    rows = with_loan_keys(nsfs)
    in_day = Window.partitionBy(*_DAY_KEYS).orderBy(
        F.col("tk_transaction_id").asc_nulls_last(),
        F.col("ario_transaction_id").asc_nulls_last(),
        F.col("resolved_date").asc_nulls_last(),
    )
    whole_day = Window.partitionBy(*_DAY_KEYS)
    rows = rows.select(
        "*",
        F.row_number().over(in_day).alias("__pos"),
        F.count(F.lit(1)).over(whole_day).alias("__n"),
        F.lag("resolved_date").over(in_day).alias("__prev_in_day"),
        F.max(F.col("tk_transaction_id").isNotNull()).over(whole_day).alias("__day_has_b"),
    )
    loan_days = Window.partitionBy(LOAN_KEY, LOAN_MISSING).orderBy("posted_date")
    whole_loan = Window.partitionBy(LOAN_KEY, LOAN_MISSING)
    days = rows.where(F.col("__pos") == F.col("__n")).select(
        *_DAY_KEYS,
        F.lag("resolved_date").over(loan_days).alias("__prev_day_last"),
        F.min("posted_date").over(whole_loan).alias("__first_day"),
        F.max("__day_has_b").over(whole_loan).alias("loan_has_platform_b"),
    )
    prev = F.when(F.col("__pos") == 1, F.col("__prev_day_last")).otherwise(F.col("__prev_in_day"))
    state = flag_states(nsfs, snapshots)
    closed = F.col("snapshot_state").isin(*cfg.closed_states)
    reason = (
        F.when(F.col("posted_date") == F.col("__first_day"), F.lit("earliest"))
        .when(prev.isNull(), F.lit("previous_unresolved"))
        .when(prev >= midnight(F.col("posted_date")), F.lit("previous_resolved_later"))
        .when(closed, F.lit("inactive_state"))
        .when(F.col("dpd_at_transaction") > cfg.max_dpd, F.lit(f"dpd_above_{cfg.max_dpd}"))
        .otherwise(F.lit("new_episode"))
    )
    return (
        rows.join(days, on=_DAY_KEYS, how="inner")
        .join(state, on=["loan_id", "posted_date"], how="left")
        .withColumn("reason", reason)
        .withColumn("is_first_nsf", F.col("reason").isin("earliest", "new_episode"))
        .select(*NSF_COLUMNS, "reason", "is_first_nsf", "loan_has_platform_b")
    )


def flagged_nsfs(nsfs: DataFrame, snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Bounces with ``is_first_nsf``, without platform A rows of loans that have platform B ids."""
    reasons = flag_reasons(nsfs, snapshots, cfg)
    return reasons.where(~F.col("loan_has_platform_b") | F.col("tk_transaction_id").isNotNull()).select(
        *FLAGGED_COLUMNS
    )


def superseded_platform_a_nsfs(nsfs: DataFrame, snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The rows episode flagging drops: bounces without a platform B id on loans that have one."""
    reasons = flag_reasons(nsfs, snapshots, cfg)
    return reasons.where(F.col("loan_has_platform_b") & F.col("tk_transaction_id").isNull()).select(
        *FLAGGED_COLUMNS
    )


def with_platform_flag(nsfs: DataFrame) -> DataFrame:
    """Bounces with ``loan_has_platform_b``, without computing episode flags.

    Per-day flags come first (partial aggregation), then the loan-wide flag over the
    small per-day table, joined back on (loan, day) so no loan is one hot key.
    """
    rows = with_loan_keys(nsfs)
    has_b = (
        rows.groupBy(*_DAY_KEYS)
        .agg(F.max(F.col("tk_transaction_id").isNotNull()).alias("__day_has_b"))
        .select(*_DAY_KEYS, F.max("__day_has_b").over(Window.partitionBy(LOAN_KEY, LOAN_MISSING))
                .alias("loan_has_platform_b"))
    )
    return rows.join(has_b, on=_DAY_KEYS, how="inner").select(*NSF_COLUMNS, "loan_has_platform_b")


def surviving_nsfs(nsfs: DataFrame) -> DataFrame:
    """The rows ``flagged_nsfs`` keeps, without computing flags.

    Which rows survive the platform drop does not depend on snapshots, so
    reports that never read ``is_first_nsf`` skip the snapshot lookup.
    """
    return with_platform_flag(nsfs).where(~F.col("loan_has_platform_b") | F.col("tk_transaction_id").isNotNull()).select(
        *NSF_COLUMNS[:-1], F.lit(None).cast("boolean").alias("is_first_nsf"), NSF_COLUMNS[-1]
    )


def episode_durations(flagged: DataFrame) -> DataFrame:
    """Delinquency episodes per loan: from a day with an episode-opening bounce to the next one.

    Every bounce belongs to the latest episode start day at or before its own
    day (bounces before a loan's first start belong to no episode).  One row per
    (loan, start day): the next start day, the days between them (NULL while
    the episode is open), and the episode's bounces, bounced dollars and
    bounces the platform resolved.  NULL loans form one loan.

    Bounces are matched to starts with the segmented as-of join, and the next
    start comes from a window over the loan's start days only, so a loan with
    a very long bounce history is not handled by one task.
    """
    from bouncebook.operators.asof import latest_at_or_before

    key = F.concat(F.when(F.col("loan_id").isNull(), F.lit("1")).otherwise(F.lit("0")),
                   F.coalesce(F.col("loan_id"), F.lit("")))
    rows = flagged.withColumn("__episode_key", key).withColumn("__day", midnight(F.col("posted_date")))
    starts = (
        rows.where(F.col("is_first_nsf"))
        .select("__episode_key", "loan_id", F.col("posted_date").alias("episode_start"))
        .distinct()
    )
    starts = starts.withColumn("__start_at", midnight(F.col("episode_start")))
    matched = latest_at_or_before(
        rows.select("__episode_key", "__day", "amount", "platform_resolved"),
        starts.select("__episode_key", "__start_at", "episode_start"),
        "__episode_key", "__day", "__episode_key", "__start_at", ["episode_start"], "__matched_at",
    ).where(F.col("episode_start").isNotNull())
    counts = matched.groupBy("__episode_key", "episode_start").agg(
        F.count(F.lit(1)).alias("nsf_count"),
        F.sum("amount").cast("decimal(38,2)").alias("nsf_amount"),
        F.count(F.when(F.col("platform_resolved"), F.lit(1))).alias("cured_count"),
    )
    by_loan = Window.partitionBy("__episode_key").orderBy("episode_start")
    return (
        starts.withColumn("next_episode_start", F.lead("episode_start").over(by_loan))
        .join(counts, on=["__episode_key", "episode_start"], how="inner")
        .select(
            "loan_id", "episode_start", "next_episode_start",
            F.datediff("next_episode_start", "episode_start").alias("episode_days"),
            "nsf_count", "nsf_amount", "cured_count",
        )
    )
