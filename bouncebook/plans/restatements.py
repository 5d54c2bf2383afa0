"""How far published weekly figures have moved since an earlier day.

Late cures, new charges and loans that move to platform B rewrite the report's past.
``EarlierReport`` rebuilds the report as it stood at a moment, and ``restatements`` sets its
weekly figures beside today's.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncebook.config import ReportConfig
from bouncebook.functions.arith import count_if, sum_if
from bouncebook.functions.calendar import ts_literal
from bouncebook.plans import nsf_events
from bouncebook.plans.report import ReportPipeline
from bouncebook.sources.tables import Sources

_WEEK = ["posted_year", "posted_week"]


class EarlierReport(ReportPipeline):
    """The report as it stood at the start of ``day``.

    Ledger postings and charges of that day or later do not exist yet, and a bounce that was
    cured then or later is still open.  The sources keep no history of other tables, so
    those are read as they are now.
    """

    def __init__(self, sources: Sources, day: dt.date, cfg: ReportConfig | None = None, materialize: bool = False):
        super().__init__(sources, cfg, materialize=materialize)
        self.moment = ts_literal(day)

    @cached_property
    def payment_ledger(self) -> DataFrame:
        return self.sources.ledger.where(F.col("posted_at") < self.moment)

    @cached_property
    def nsf_events(self) -> DataFrame:
        s, known = self.sources, F.col("created_at") < self.moment
        found = nsf_events.nsf_events(
            s.charges_a.where(known), s.charges_b.where(known), s.charge_details_b, self.payment_ledger, self.cfg
        )
        cured_later = F.coalesce(F.col("resolved_date") >= self.moment, F.lit(False))
        return self._stage(found.withColumns({
            "platform_resolved": F.col("platform_resolved") & ~cured_later,
            "resolved_date": F.when(~cured_later, F.col("resolved_date")),
        }))


def restatements(then: DataFrame, now: DataFrame) -> DataFrame:
    """Weekly payments, bounces, episode-opening bounces and cures in two states of the report's transactions.

    One row per week of ``then``; a week that has no transactions left in ``now`` gets zeros.
    """
    earlier, current = _weekly(then, "then"), _weekly(now, "now")
    measures = [name.removesuffix("_then") for name in earlier.columns if name not in _WEEK]
    both = earlier.join(current, _WEEK, "left").fillna(0, [f"{m}_now" for m in measures])
    return both.select(*_WEEK, *[_typed(f"{m}_{state}") for m in measures for state in ("then", "now")])


def _typed(name: str) -> Column:
    return F.col(name).cast("long" if "_count_" in name else "decimal(38,2)").alias(name)


def _weekly(rows: DataFrame, state: str) -> DataFrame:
    amount = F.col("amount")
    return rows.groupBy(*_WEEK).agg(
        sum_if(F.col("pymt_type") == "Payment", amount).alias(f"payment_amount_{state}"),
        sum_if(F.col("is_nsf"), amount).alias(f"nsf_amount_{state}"),
        sum_if(F.col("first_nsf"), amount).alias(f"first_nsf_amount_{state}"),
        count_if(F.col("resolved")).alias(f"cured_count_{state}"),
    ).fillna(0)
