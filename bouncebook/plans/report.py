"""The 46-column failed-payment report and the pipeline that builds it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.plans import episodes, nsf_events, payment_plans, transactions
from bouncebook.plans.attributes import (
    LOAN_COLUMNS, PORTFOLIO_COLUMNS, SNAPSHOT_COLUMNS, loan_attributes, portfolio_by_day, with_snapshots,
)
from bouncebook.plans.transactions import TRANSACTION_COLUMNS
from bouncebook.sources.store import stored_stage
from bouncebook.sources.tables import Sources

REPORT_COLUMNS = (*TRANSACTION_COLUMNS, *LOAN_COLUMNS, *SNAPSHOT_COLUMNS, *PORTFOLIO_COLUMNS)


class ReportPipeline:
    """Builds the report's stages from the raw sources, each stage once."""

    def __init__(self, sources: Sources, cfg: ReportConfig | None = None, only_loans: DataFrame | None = None,
                 materialize: bool = False):
        """``only_loans`` (a ``loan_id`` column, NULL meaning the NULL loan) limits the
        transactions to those loans; bounce detection still reads every source,
        because one platform id can tie rows of several loans together.

        With ``materialize`` the stages that later steps read more than once
        (bounces, enriched rows, transactions feeding plan attribution, plan
        matches) are written to the
        session's checkpoint folder as they are first used.  Later steps then
        read the stored stage instead of recomputing it from the ledger in
        every branch of the plan, and a lost executor does not send the job
        back to the sources.
        """
        self.sources = sources
        self.cfg = cfg or ReportConfig()
        self.only_loans = only_loans
        self.materialize = materialize

    def _stage(self, df: DataFrame) -> DataFrame:
        return stored_stage(df) if self.materialize else df

    def _scoped(self, rows: DataFrame, loan: F.Column) -> DataFrame:
        if self.only_loans is None:
            return rows
        loans = self.only_loans.select(F.col("loan_id").alias("__scope_loan")).distinct()
        return rows.join(loans, loan.eqNullSafe(loans["__scope_loan"]), "left_semi")

    @cached_property
    def payment_ledger(self) -> DataFrame:
        """Ledger rows whose payments enter the report (all, or those of ``only_loans``)."""
        return self._scoped(self.sources.ledger, nsf_events.posting_loan())

    @cached_property
    def nsf_events(self) -> DataFrame:
        s = self.sources
        return self._stage(nsf_events.nsf_events(s.charges_a, s.charges_b, s.charge_details_b, s.ledger, self.cfg))

    @cached_property
    def flag_reasons(self) -> DataFrame:
        scoped = self._scoped(self.nsf_events, F.col("loan_id"))
        return episodes.flag_reasons(scoped, self.sources.loan_snapshots, self.cfg)

    @cached_property
    def flagged_nsfs(self) -> DataFrame:
        return self.flag_reasons.where(
            ~F.col("loan_has_platform_b") | F.col("tk_transaction_id").isNotNull()
        ).select(*episodes.FLAGGED_COLUMNS)

    @cached_property
    def superseded_nsfs(self) -> DataFrame:
        return self.flag_reasons.where(
            F.col("loan_has_platform_b") & F.col("tk_transaction_id").isNull()
        ).select(*episodes.FLAGGED_COLUMNS)

    @cached_property
    def all_transactions(self) -> DataFrame:
        return transactions.all_transactions(self.flagged_nsfs, self.payment_ledger, self.cfg)

    @cached_property
    def transactions(self) -> DataFrame:
        """The 17 transaction columns of the report."""
        return transactions.report_transactions(self.all_transactions, self.cfg)

    @cached_property
    def staged_transactions(self) -> DataFrame:
        """``transactions``, stored once for steps that read them several times."""
        return self._stage(self.transactions)

    @cached_property
    def unflagged_transactions(self) -> DataFrame:
        """Report transactions without episode flags (``first_nsf`` NULL).

        The same rows as ``transactions``: which bounces survive does not depend
        on snapshots, so reports that never read ``first_nsf`` skip the
        snapshot lookup entirely.
        """
        unflagged = episodes.surviving_nsfs(self._scoped(self.nsf_events, F.col("loan_id")))
        return transactions.report_transactions(
            transactions.all_transactions(unflagged, self.payment_ledger, self.cfg), self.cfg
        )

    @cached_property
    def plan_matches(self) -> DataFrame:
        """One-to-one attribution of payment plans to episode-opening bounces."""
        return self._stage(
            payment_plans.plan_matches(self.staged_transactions, self.sources.payment_plans, self.cfg)
        )

    @cached_property
    def nsf_payment_plans(self) -> DataFrame:
        """Every episode-opening bounce with its plan or empty plan columns."""
        return payment_plans.nsf_payment_plans(self.staged_transactions, self.plan_matches)

    @cached_property
    def loan_attributes(self) -> DataFrame:
        s = self.sources
        return loan_attributes(s.loans, s.loan_referential, s.merchants, s.adjudications, self.cfg)

    @cached_property
    def portfolio_by_day(self) -> DataFrame:
        return portfolio_by_day(self.sources.portfolio_snapshots)

    def enrich(self, rows: DataFrame, *, loans: bool = True, snapshots: bool = True,
               portfolio: bool = True) -> DataFrame:
        """``rows`` with the chosen attribute groups appended, one row out per row in.

        With snapshots, ``rows`` are read twice (their keys, then the rows themselves), so
        they are stored first when the pipeline materializes stages.
        """
        if snapshots:
            rows = with_snapshots(self._stage(rows), self.sources.loan_snapshots)
        if loans:
            # A posting without a loan, or with an unknown one, belongs to a new client.
            rows = rows.join(self.loan_attributes, on="loan_id", how="left").withColumn(
                "client_type", F.coalesce("client_type", F.lit("New"))
            )
        if portfolio:
            # The day table holds at most 7 rows per weekly snapshot: its size is
            # bounded by the calendar, not by the data, so it is broadcast.
            days = self.portfolio_by_day.select("posted_date", *PORTFOLIO_COLUMNS)
            rows = rows.join(F.broadcast(days), on="posted_date", how="left")
        return rows

    def enrich_totals(self, totals: DataFrame, *, snapshots: bool) -> DataFrame:
        """Sums per loan and period with the loan's attributes, or per loan and day with its snapshot's."""
        return self.enrich(totals, loans=not snapshots, snapshots=snapshots, portfolio=False)

    @cached_property
    def report(self) -> DataFrame:
        """The 46-column report: one row per report transaction."""
        return self.enrich(self.transactions).select(*REPORT_COLUMNS)

    def register_views(self, prefix: str = "") -> dict[str, DataFrame]:
        """Create or replace temporary views of the intermediate stages, for ad-hoc SQL.

        Views: ``nsf_events``, ``flagged_nsfs``, ``all_transactions``,
        ``plan_matches`` and ``nsf_payment_plans`` (each with ``prefix``).
        """
        frames = {
            "nsf_events": self.nsf_events,
            "flagged_nsfs": self.flagged_nsfs,
            "all_transactions": self.all_transactions,
            "plan_matches": self.plan_matches,
            "nsf_payment_plans": self.nsf_payment_plans,
        }
        for name, frame in frames.items():
            frame.createOrReplaceTempView(f"{prefix}{name}")
        return frames

    def report_on(self, rows: DataFrame) -> DataFrame:
        """The report over given transaction rows (used by targeted refreshes)."""
        return self.enrich(rows).select(*REPORT_COLUMNS)
