"""Operators checked against brute force on generated rows, and plan shape checks.

Ids and values are generated for the tests.
"""

import contextlib
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from bouncebook import jobs
from bouncebook.operators.asof import latest_at_or_before
from bouncebook.operators.intervals import covering_intervals, interval_lookup
from bouncebook.operators.top1 import top1
from compare import data_dir
from builders import frame

BASE = dt.datetime(2024, 1, 1)


def _intervals(rng, longest):
    rows = []
    for loan in ["a", "b", "c"]:
        start = BASE
        for version in range(rng.randint(3, 25)):
            length = dt.timedelta(hours=rng.randint(1, 24 * longest))
            end = None if rng.random() < 0.08 else start + length
            updated = None if rng.random() < 0.1 else start + dt.timedelta(minutes=rng.randint(0, 10_000))
            rows.append((loan, start, end, updated, f"v{version}"))
            # overlapping re-versions and shared boundaries
            start = start + length - (dt.timedelta(days=rng.randint(0, 5)) if rng.random() < 0.2 else dt.timedelta())
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("open_ended", [True, False])
@pytest.mark.parametrize("longest", [70, 2500])
def test_interval_lookup_matches_brute_force(spark, seed, open_ended, longest):
    rng = random.Random(seed)
    versions = _intervals(rng, longest)
    keys = sorted({(loan, (BASE + dt.timedelta(days=rng.randint(-5, 6 * longest))).date())
                   for loan in ["a", "b", "c", "z"] for _ in range(60)})
    schema = "loan STRING, vf TIMESTAMP_NTZ, vt TIMESTAMP_NTZ, upd TIMESTAMP_NTZ, name STRING"
    got = interval_lookup(
        frame(spark, keys, "loan STRING, day DATE"), "loan", "day", frame(spark, versions, schema), "vf", "vt",
        [F.col("upd").desc_nulls_first(), F.col("vf").desc(), F.col("name")], open_ended=open_ended, bucket_days=7,
    )
    got = {(r["loan"], r["day"]): r["name"] for r in got.collect()}
    expected = {}
    for loan, day in keys:
        at = dt.datetime.combine(day, dt.time())
        covering = [v for v in versions if v[0] == loan and v[1] <= at
                    and ((v[2] is None and open_ended) or (v[2] is not None and at <= v[2]))]
        if covering:
            best = sorted(covering, key=lambda v: (v[3] is not None, -(v[3] or BASE).timestamp(),
                                                   -v[1].timestamp(), v[4]))[0]
            expected[(loan, day)] = best[4]
    assert got == expected


def test_days_are_sent_once_for_closed_and_current_intervals(spark):
    """A current interval shares the block size of the closed ones, so a day meets both in one place."""
    start = dt.datetime(2024, 4, 20)
    versions = [("a", start, start + dt.timedelta(days=40), "closed"), ("a", start + dt.timedelta(days=3), None, "current")]
    days = [("a", dt.date(2024, 5, 1)), ("a", dt.date(2024, 7, 1))]
    found = covering_intervals(
        frame(spark, days, "loan STRING, day DATE"), "loan", "day",
        frame(spark, versions, "loan STRING, vf TIMESTAMP_NTZ, vt TIMESTAMP_NTZ, name STRING"), "vf", "vt", [F.col("vf").desc()], open_ended=True,
    )
    assert sorted((r["day"], r["name"]) for r in found.collect()) == [(day, "current") for _, day in days]


@pytest.mark.parametrize("seed", [4, 5])
def test_latest_at_or_before_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rights = sorted({(rng.choice("mnop"), BASE + dt.timedelta(days=rng.randint(0, 300), hours=rng.randint(0, 3)))
                     for _ in range(120)})
    rights = [(m, t, rng.choice([None, rng.randint(1, 999)])) for m, t in rights]
    lefts = [(f"l{i}", rng.choice(["m", "n", "o", "q", None]),
              rng.choice([None, BASE + dt.timedelta(days=rng.randint(-20, 330), hours=rng.randint(0, 3))]))
             for i in range(150)]
    lefts += [("exact", rights[5][0], rights[5][1])]
    got = latest_at_or_before(
        frame(spark, lefts, "id STRING, merchant STRING, at TIMESTAMP_NTZ"),
        frame(spark, rights, "merchant STRING, t TIMESTAMP_NTZ, value INT"),
        "merchant", "at", "merchant", "t", ["value"], "matched_at",
    )
    got = {r["id"]: (r["matched_at"], r["value"]) for r in got.collect()}
    assert len(got) == len(lefts)
    for key, merchant, at in lefts:
        candidates = [r for r in rights if merchant is not None and at is not None and r[0] == merchant and r[1] <= at]
        best = max(candidates, key=lambda r: r[1]) if candidates else (None, None, None)
        assert got[key] == (best[1], best[2]), key


def _physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top1_reduces_each_group_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = _physical_plan(top1(df, ["k"], [F.col("v").desc()]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert sorted(r["v"] for r in top1(df, ["k"], [F.col("v").desc()]).collect()) == [997, 998, 999]


@pytest.mark.parametrize("name", ["flagged_nsfs", "nsf_report_transactions", "weekly_loan_exposure",
                                  "cure_curve_first_nsfs", "plan_uptake_curve", "snapshot_interval_overlaps"])
def test_plans_stay_in_the_jvm_and_avoid_nested_loops(spark, name):
    plan = _physical_plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_filters_reach_the_ledger_scan(spark):
    plan = _physical_plan(jobs.daily_loan_payments(spark, data_dir("sf0.01")))
    assert "PushedFilters" in plan and "IsNotNull(posted_at)" in plan and "GreaterThan(debit_amount" in plan
    assert "ReadSchema: struct<loan_guid:string,correlation_id:string,correlation_guid:string" in plan


@pytest.mark.parametrize("days", [1, 7, 30])
def test_snapshot_overlaps_do_not_depend_on_the_block_size(spark, days):
    from bouncebook.plans.quality import snapshot_interval_overlaps
    from bouncebook.plans.reference_sql import REFERENCE_SQL
    from bouncebook.sources.tables import load_sources
    from compare import diff, duckdb_rows

    source_dir = data_dir("sf0.01")
    got = snapshot_interval_overlaps(load_sources(spark, source_dir).loan_snapshots, bucket_days=days)
    expected = duckdb_rows(REFERENCE_SQL["snapshot_interval_overlaps"], source_dir)[1]
    assert not diff([tuple(r) for r in got.collect()], expected)
