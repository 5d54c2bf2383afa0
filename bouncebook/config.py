"""Parameters of the failed-payment report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportConfig:
    """Fixed settings shared by every stage of the report.

    history_start: bounces are looked for from this day (charges strictly after
        its midnight, ledger legs on or after it); earlier history only warms up
        the episode flags.
    report_start: first day of the reporting period (bounces and payments).
    resolution_days: a bounce counts as resolved when the platform cured it
        within this many days.
    max_dpd: a bounce on a loan more than this many days past due does not open
        a new episode.
    sales_target_id: credit-decision model whose context carries the declared
        monthly sales.
    plan_window_days: a payment plan is attributed to a bounce when it starts
        at most this many days after it.
    plan_curve_days: number of points (days 0 .. n-1) of the plan uptake curve.
    cure_window_days: last day of the cure curves, which start at day 1.
    as_of: the day the curves and aging reports are observed; ``None`` means
        the session's current date.
    """

    history_start: dt.date = dt.date(2023, 1, 1)
    report_start: dt.date = dt.date(2024, 1, 1)
    resolution_days: int = 14
    max_dpd: int = 2
    sales_target_id: int = 5
    plan_window_days: int = 55
    plan_curve_days: int = 55
    cure_window_days: int = 30
    as_of: dt.date | None = None
    # Loan states in which a bounce can never open a new episode.
    closed_states: tuple[str, ...] = field(
        default=("writtenoff", "readyforsettlement", "readyforwriteoff", "settled", "suspended")
    )
