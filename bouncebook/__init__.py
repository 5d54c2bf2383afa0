"""Failed loan payment (NSF) analytics on Spark.

The package reconciles bounced payments from two servicing platforms against a
posting ledger, flags the bounces that open a new delinquency episode, enriches
every transaction with point-in-time loan, merchant and portfolio attributes and
derives weekly failure rates, exposure, cohort cure curves and payment-plan
uptake.  Every step is a lazy ``DataFrame -> DataFrame`` function so Catalyst
plans the whole report as one job.
"""

from bouncebook.config import ReportConfig

__all__ = ["ReportConfig"]
