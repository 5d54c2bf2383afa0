"""Banding of scores, balances, ages, terms, sales and loan sizes.

Every band includes its lower edge and excludes its upper edge; NULL input
gives a NULL band.  The labels are the ones the report publishes, including
their mixed ``K`` and ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (edges, labels): len(labels) == len(edges) + 1.
FICO_BANDS = ((600, 650, 700, 750), ("below 600", "600-649", "650-699", "700-749", "750 or above"))
BALANCE_BANDS = ((10000, 20000, 50000), ("below $10k", "$10K-$20k", "$20K-$50k", "$50k or above"))
AGE_BANDS = ((90, 180, 365), ("less than 3 months", "3-6 months", "6-12 months", "12 months or above"))
TERM_BANDS = ((9, 12, 18), ("less than 9 months", "9-12 months", "12-18 months", "18 months or above"))
SALES_BANDS = (
    (50000, 100000, 200000, 1000000),
    ("below $50k", "$50K-$100k", "$100k-$200k", "$200k-$1M", "$1M or above"),
)
ORIGINATION_AMOUNT_BANDS = (
    (25000, 50000, 100000),
    ("below $25k", "$25K-$50k", "$50K-$100k", "$100k or above"),
)


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band ``value`` falls in, or NULL for a NULL value."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    expr = F.when(value < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.when(value >= F.lit(edges[-1]), F.lit(labels[-1]))


def fico_bucket(score: Column) -> Column:
    return bucketize(score, *FICO_BANDS)


def balance_bucket(balance: Column) -> Column:
    return bucketize(balance, *BALANCE_BANDS)


def age_bucket(days: Column) -> Column:
    return bucketize(days, *AGE_BANDS)


def term_bucket(months: Column) -> Column:
    return bucketize(months, *TERM_BANDS)


def sales_bucket(sales: Column) -> Column:
    return bucketize(sales, *SALES_BANDS)


def origination_amount_bucket(amount: Column) -> Column:
    return bucketize(amount, *ORIGINATION_AMOUNT_BANDS)
