"""Repaired history, write-off and censored curves, reconciliation: hand cases and brute force on made-up loans."""

import datetime as dt
import random

from pyspark.sql import functions as F

from bouncebook import jobs
from bouncebook.plans.cures import censored_cure_curve
from bouncebook.plans.history import repaired_loan_history
from bouncebook.plans.quality import snapshot_interval_overlaps
from bouncebook.plans.writeoffs import writeoff_curve
from bouncebook.sources.schemas import SOURCE_SCHEMAS
from builders import d, frame, ts
from compare import data_dir

DAY = dt.timedelta(days=1)
ZERO = ts("2024-01-01 00:00:00")


def version(loan, start, end, updated, state="active"):
    return (loan, start, end, updated, state, None, 0, "open", 0, 0.0, 0, 0, 0, 0, 700, None)


def snapshots(spark, rows):
    return frame(spark, rows, SOURCE_SCHEMAS["loan_snapshots"])


def test_history_equals_the_version_in_force_at_every_instant(spark):
    rng = random.Random(2)
    rows = []
    for loan in "abc":
        for i in range(60):
            start = ZERO + rng.randrange(150) * DAY
            end = rng.choice([None] + [start + n * DAY for n in (0, 1, 2, 5, 9, 40, 120)] * 2)
            rows.append(version(loan, start, end, rng.choice([None, start, ZERO + rng.randrange(9) * DAY]), f"s{i}"))
    rows += rows[:40]
    found = repaired_loan_history(snapshots(spark, rows), block_days=7)
    spans = sorted((r[0], r[1], r[2] or ts("9999-01-01 00:00:00"), r[4]) for r in found.collect())
    for (loan, start, end, state), after in zip(spans, spans[1:] + [("", None, None, "")]):
        assert start < end and (loan != after[0] or end <= after[1])
        assert (loan, end, state) != (after[0], after[1], after[3])
    for loan in "abc":
        for at in (ZERO + i * DAY for i in range(300)):
            covering = [r for r in set(rows) if r[0] == loan and r[1] <= at and (r[2] is None or at < r[2])]
            rank = lambda r: (r[3] is None, r[3] or ZERO, r[1])
            best = {r[4] for r in covering if rank(r) == max(map(rank, covering))}
            state = [s[3] for s in spans if s[0] == loan and s[1] <= at < s[2]]
            assert len(state) == bool(best) and set(state) <= best
    again = repaired_loan_history(found, block_days=30)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))


def test_a_correction_splits_a_longer_version(spark):
    rows = [version("a", ZERO, None, ZERO), version("a", ZERO + 40 * DAY, ZERO + 41 * DAY, None, "late")]
    found = sorted((r[1], r[2], r[4]) for r in repaired_loan_history(snapshots(spark, rows)).collect())
    assert found == [(ZERO, ZERO + 40 * DAY, "active"), (ZERO + 40 * DAY, ZERO + 41 * DAY, "late"), (ZERO + 41 * DAY, None, "active")]


def test_copies_and_equal_starts_overlap(spark):
    end = ZERO + 3 * DAY
    count = lambda rows: snapshot_interval_overlaps(snapshots(spark, rows)).count()
    assert count([version("a", ZERO, end, ZERO)] * 3) == 3
    assert count([version("a", ZERO, ZERO, ZERO)] * 3) == 0
    assert count([version("a", ZERO, end, ZERO), version("a", ZERO, None, ZERO)]) == 1
    assert count([version("a", ZERO, end, ZERO), version("a", ZERO, end, ZERO, "late")]) == 1
    assert count([version("a", ZERO, end, ZERO)] * 2 + [version("a", end, None, ZERO)]) == 1


REPORT = "loan_id STRING, posted_date DATE, posted_year STRING, posted_month INT, amount DECIMAL(28,2), is_nsf BOOLEAN, platform_resolved BOOLEAN, time_to_cure INT"


def bounce(loan, posted, amount, resolved=False, cure=None, year="2024"):
    return (loan, d(posted), year, 1, amount, True, resolved, cure)


def test_writeoffs_open_earlier_and_later(spark):
    off = lambda loan, start, end: version(loan, ts(start), end and ts(end), ZERO, "writtenoff")
    states = [
        off("earlier", "2023-06-01 00:00:00", None), off("later", "2024-01-12 15:00:00", "2024-02-01 00:00:00"),
        off("ended", "2023-06-01 00:00:00", "2024-01-10 00:00:00"), off("until noon", "2024-01-02 00:00:00", "2024-01-10 12:00:00"),
        version("never", ZERO, None, ZERO, "late"),
    ]
    loans = ["earlier", "later", "ended", "until noon", "never", None]
    report = frame(spark, [bounce(loan, "2024-01-10", 10 * (i + 1)) for i, loan in enumerate(loans)] + [bounce("never", "2024-01-10", None, year="2023")], REPORT)
    curve = writeoff_curve(report, snapshots(spark, states), F.col("is_nsf"), 3, d("2025-01-01"))
    found = {(r["posted_year"], r["days_since_nsf"]): (r["amount_writeoff_rate"], r["count_writeoff_rate"]) for r in curve.collect()}
    early, late = (50 / 210, 2 / 6), (70 / 210, 3 / 6)
    assert found == {("2024", 0): early, ("2024", 1): early, ("2024", 2): late, ("2024", 3): late, **{("2023", i): (None, 0.0) for i in range(4)}}


def test_open_bounces_count_while_they_are_watched(spark):
    """Of five bounces one is cured on day 1, one is watched for one day only, and one is cured on day 2."""
    report = frame(spark, [
        bounce("a", "2025-01-01", 10, True, 1), bounce("b", "2025-01-09", 10), bounce("c", "2025-01-01", 20, True, 2),
        bounce("d", "2025-01-01", 10, True, 50), bounce("e", "2025-01-01", None), bounce("f", "2025-01-11", 10),
    ], REPORT)
    found = {r["days_since_nsf"]: tuple(r)[2:] for r in censored_cure_curve(report, F.col("is_nsf"), 4, d("2025-01-10")).collect()}
    assert {k: v[:2] for k, v in found.items()} == {0: (5, 0), 1: (5, 1), 2: (3, 1), 3: (2, 0), 4: (2, 0)}
    shares = {0: (0, 0), 1: (1 / 5, 1 / 5), 2: (1 - 4 / 5 * 2 / 3, 1 - 4 / 5 * 1 / 3)}
    for day, (count_share, amount_share) in {**shares, 3: shares[2], 4: shares[2]}.items():
        assert abs(found[day][2] - count_share) < 1e-12 and abs(found[day][3] - amount_share) < 1e-12


def test_reconciliation_accounts_for_every_leg(spark):
    folder = data_dir("odd")
    found = jobs.reversal_reconciliation(spark, folder).groupBy("month").agg(F.sum("leg_count"), F.sum("leg_amount"))
    legs = spark.read.parquet(f"{folder}/ledger.parquet").where(
        "transaction_type = 'Reversal' and request_type = 'normal_payments' and posted_at >= '2024-01-01' and debit_amount > 0"
    ).groupBy(F.expr("cast(date_trunc('month', posted_at) as date)")).agg(F.count("*"), F.sum("debit_amount"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, legs.collect()))


def test_worklist_totals_equal_the_aging_report(spark):
    total = lambda df: tuple(df.agg(F.sum("open_count"), F.sum("open_amount")).first())
    folder = data_dir("odd")
    assert total(jobs.open_nsf_worklist(spark, folder)) == total(jobs.open_nsf_aging(spark, folder))


def test_equal_rows_have_equal_digests(spark):
    """Text, NULLs, fractions of a second and zeros are told apart as GROUP BY does it."""
    from bouncebook.plans.quality import row_digest

    table = spark.sql("""SELECT * FROM VALUES ('ab', 'c', 0.0D, TIMESTAMP_NTZ'2024-01-01 00:00:00.000001'), ('a', 'bc', 0.0D, TIMESTAMP_NTZ'2024-01-01 00:00:00.000001'),
        ('ab', 'c', -0.0D, TIMESTAMP_NTZ'2024-01-01 00:00:00.000001'), ('ab', 'c', 0.0D, TIMESTAMP_NTZ'2024-01-01 00:00:00.000002'), ('ab', NULL, 0.0D, NULL), ('ab', '', 0.0D, NULL), ('ab', '-', 0.0D, NULL)""")
    assert table.select(row_digest(table)).distinct().count() == table.distinct().count() == 6
