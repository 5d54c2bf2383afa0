"""Hand-worked cases for the report's rules, on tables built in the tests.

All loans, ids and amounts are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bouncebook import jobs
from bouncebook.config import ReportConfig
from bouncebook.functions import bands
from bouncebook.functions.calendar import iso_week, iso_year_text
from bouncebook.plans import cures, payment_plans, rates
from bouncebook.plans.attributes import portfolio_by_day
from builders import d, frame, ts, write_sources

LOAN = "loan-1"


def test_episode_flag_rules(spark, scratch):
    # posted, resolved, snapshot state, final dpd, overridden dpd, open-ended snapshot
    cases = [
        ("2024-01-02", "2024-01-05", "writtenoff", 0, None, False),
        ("2024-01-05", None, "active", 0, None, False),
        ("2024-01-20", "2024-01-21", "active", 0, None, False),
        ("2024-02-01", "2024-02-02", "suspended", 0, None, False),
        ("2024-02-10", "2024-02-11", "active", 3, None, False),
        ("2024-02-20", "2024-02-21", "active", 9, 2, False),
        ("2024-03-01", None, "suspended", 0, None, True),
    ]
    charges_b, details, snapshots = [], [], []
    for i, (posted, resolved, state, dpd, override, open_ended) in enumerate(cases):
        guid = f"tk-{i}"
        charges_b.append((guid, LOAN, d(posted), 100, resolved is not None, "bounce", ts("2023-06-01 00:00:00")))
        if resolved:
            details.append((guid, ts(resolved + " 00:00:00"), None))
        start = ts(posted + " 00:00:00")
        end = None if open_ended else ts(posted + " 23:00:00")
        snapshots.append((LOAN, start, end, start, state, override, dpd, "open", 0, 0.0, 0, 1000, 900, 1000, 700,
                          ts("2023-01-15 00:00:00")))
    folder = write_sources(spark, scratch, {
        "charges_b": charges_b, "charge_details_b": details, "loan_snapshots": snapshots,
    })
    reasons = {r["posted_date"].isoformat(): (r["reason"], r["is_first_nsf"])
               for r in jobs.episode_flag_reasons(spark, folder).collect()}
    assert reasons == {
        "2024-01-02": ("earliest", True),
        "2024-01-05": ("previous_resolved_later", False),
        "2024-01-20": ("previous_unresolved", False),
        "2024-02-01": ("inactive_state", False),
        "2024-02-10": ("dpd_above_2", False),
        "2024-02-20": ("new_episode", True),
        "2024-03-01": ("new_episode", True),
    }
    flagged = {r["posted_date"].isoformat(): r["is_first_nsf"] for r in jobs.flagged_nsfs(spark, folder).collect()}
    assert flagged == {k: v[1] for k, v in reasons.items()}


def test_platform_b_supersedes_platform_a(spark, scratch):
    ledger = [
        ("mt-1", LOAN, None, "ario-1", None, "Reversal", "normal_payments", 50, ts("2024-01-10 09:00:00")),
        ("mt-2", "loan-2", None, "ario-2", None, "Reversal", "normal_payments", 70, ts("2024-01-11 09:00:00")),
    ]
    charges_a = [("mt-1", "FAILED", "a", 50, ts("2024-01-09 00:00:00"), None),
                 ("mt-2", "RESOLVED", "b", 70, ts("2024-01-09 00:00:00"), ts("2024-01-15 00:00:00"))]
    charges_b = [("tk-9", LOAN, d("2024-02-01"), 80, False, "c", ts("2024-02-01 00:00:00"))]
    folder = write_sources(spark, scratch, {"ledger": ledger, "charges_a": charges_a, "charges_b": charges_b})
    kept = {(r["loan_id"], r["nsf_source"]) for r in jobs.flagged_nsfs(spark, folder).collect()}
    dropped = {(r["loan_id"], r["nsf_source"]) for r in jobs.superseded_platform_a_nsfs(spark, folder).collect()}
    assert kept == {(LOAN, "Turnkey"), ("loan-2", "Ario")}
    assert dropped == {(LOAN, "Ario")}


def test_history_boundaries(spark, scratch):
    midnight = ts("2023-01-01 00:00:00")
    ledger = [("mt-1", LOAN, None, "ario-1", None, "Reversal", "normal_payments", 10, midnight),
              ("mt-2", LOAN, None, "ario-2", None, "Reversal", "normal_payments", 10, midnight)]
    charges_a = [("mt-1", "FAILED", "at the boundary", 10, midnight, None),
                 ("mt-2", "FAILED", "just after", 10, ts("2023-01-01 00:00:01"), None)]
    folder = write_sources(spark, scratch, {"ledger": ledger, "charges_a": charges_a})
    rows = jobs.platform_a_nsfs(spark, folder).collect()
    assert [r["description"] for r in rows] == ["just after"]


def _report_row(spark, rows):
    schema = ("posted_year STRING, posted_week INT, posted_month INT, posted_date DATE, pymt_type STRING, "
              "amount DECIMAL(28,2), is_nsf BOOLEAN, first_nsf BOOLEAN, time_to_cure INT, resolved BOOLEAN, "
              "loan_id STRING, transaction_id STRING, resolved_date TIMESTAMP_NTZ")
    return frame(spark, rows, schema)


def test_weekly_rates(spark):
    day = d("2024-03-04")
    report = _report_row(spark, [
        ("2024", 10, 3, day, "Payment", 600, False, None, None, None, "l", "p1", None),
        ("2024", 10, 3, day, "Payment", 300, False, None, None, None, "l", "p2", None),
        ("2024", 10, 3, day, "NSF", 100, True, True, None, None, "l", "n1", None),
        ("2024", 10, 3, day, "NSF", 200, True, False, None, None, "l", "n2", None),
    ])
    amount_all = rates.weekly_amount_rate(report, F.col("is_nsf")).first()
    amount_first = rates.weekly_amount_rate(report, F.col("first_nsf")).first()
    count_all = rates.weekly_frequency_rate(report, F.col("is_nsf")).first()
    count_first = rates.weekly_frequency_rate(report, F.col("first_nsf")).first()
    assert amount_all["nsf_amount_rate"] == pytest.approx(300 / 1200)
    assert amount_first["nsf_amount_rate"] == pytest.approx(100 / 1000)
    assert count_all["nsf_frequency_rate"] == pytest.approx(2 / 4)
    assert count_first["nsf_frequency_rate"] == pytest.approx(1 / 3)


def test_cure_curve(spark):
    day = d("2024-03-01")
    report = _report_row(spark, [
        ("2024", 9, 3, day, "NSF", 100, True, True, 2, True, "l", "a", None),
        ("2024", 9, 3, day, "NSF", 200, True, True, 14, True, "l", "b", None),
        ("2024", 9, 3, day, "NSF", 300, True, True, 15, False, "l", "c", None),
        ("2024", 9, 3, day, "NSF", 400, True, True, None, None, "l", "e", None),
    ])
    curve = {r["days_since_nsf"]: r for r in
             cures.cure_curve(report, F.col("is_nsf"), 30, as_of=dt.date(2025, 3, 15)).collect()}
    assert sorted(curve) == list(range(1, 31))
    assert curve[1]["posted_year"] is None and curve[1]["amount_cure_rate"] is None
    for day_number in range(2, 14):
        assert curve[day_number]["amount_cure_rate"] == pytest.approx(0.1)
        assert curve[day_number]["count_cure_rate"] == pytest.approx(0.25)
    for day_number in range(14, 31):
        assert curve[day_number]["amount_cure_rate"] == pytest.approx(0.3)
        assert curve[day_number]["count_cure_rate"] == pytest.approx(0.5)


def test_plan_attribution_rules(spark):
    cases = [
        ("deferred", "2024-03-05", ("Deferred", 4)),
        ("deferred", "2024-03-10", None),
        ("reduction", "2024-03-10", None),
        ("reduction", "2024-03-11", ("Reduction and skip", 10)),
        ("nominal", "2024-02-29", None),
        ("nominal", "2024-04-25", ("Other", 55)),
        ("nominal", "2024-04-26", None),
        ("hardship_other", "2024-03-05", None),
    ]
    report_rows, plan_rows = [], []
    for i, (plan_type, start, _) in enumerate(cases):
        loan = f"loan-{i}"
        report_rows.append(("2024", 9, 3, d("2024-03-01"), "NSF", 100, True, True, 9, True, loan, f"tx-{i}",
                            ts("2024-03-10 00:00:00")))
        plan_rows.append((f"pp-{i}", None, loan, "m", plan_type, ts(start + " 08:00:00"), None))
    report = _report_row(spark, report_rows)
    plans = frame(spark, plan_rows, "guid STRING, turnkey_guid STRING, loan_guid STRING, "
                                  "merchant_guid STRING, plan_type STRING, start_date TIMESTAMP_NTZ, "
                                  "end_date TIMESTAMP_NTZ")
    cfg = ReportConfig()
    matched = {r["transaction_id"]: (r["plan_category"], r["time_to_payment_plan"])
               for r in payment_plans.plan_matches(report, plans, cfg).collect()}
    assert matched == {f"tx-{i}": expected for i, (_, _, expected) in enumerate(cases) if expected}
    everything = payment_plans.nsf_payment_plans(report, payment_plans.plan_matches(report, plans, cfg))
    assert everything.count() == len(cases)
    curve = payment_plans.plan_uptake_curve(report, everything, F.lit(True), cfg)
    assert curve.where(F.col("plan_category") == "Other").count() == 0


def test_one_plan_per_bounce_and_bounce_per_plan(spark):
    report = _report_row(spark, [
        ("2024", 9, 3, d("2024-03-01"), "NSF", 100, True, True, None, None, "L", "early", None),
        ("2024", 10, 3, d("2024-03-05"), "NSF", 100, True, True, None, None, "L", "late", None),
    ])
    plans = frame(
        spark,
        [("p1", None, "L", "m", "nominal", ts("2024-03-06 00:00:00"), None),
         ("p2", None, "L", "m", "nominal", ts("2024-03-07 00:00:00"), None)],
        "guid STRING, turnkey_guid STRING, loan_guid STRING, merchant_guid STRING, plan_type STRING, "
        "start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ")
    rows = payment_plans.plan_matches(report, plans, ReportConfig()).collect()
    # Both plans first pick the latest bounce; it keeps the earlier plan, and p2 is not reassigned.
    assert [(r["transaction_id"], r["pp_guid"]) for r in rows] == [("late", "p1")]


def test_portfolio_week_takes_latest_snapshot(spark):
    snaps = frame(
        spark,
        [(d("2024-05-01"), 1), (d("2024-05-07"), 2), (d("2024-05-08"), 3)],
        "as_of_date DATE, total_outstanding_balance DECIMAL(18,2)")
    by_day = {r["posted_date"]: r["portfolio_outstanding"] for r in portfolio_by_day(snaps).collect()}
    assert by_day[d("2024-05-01")] == 2


def test_iso_calendar(spark):
    row = spark.range(1).select(
        iso_year_text(F.lit(d("2024-12-30"))).alias("y"), iso_week(F.lit(d("2024-12-30"))).alias("w"),
        F.month(F.lit(d("2024-12-30"))).alias("m"),
    ).first()
    assert (row["y"], row["w"], row["m"]) == ("2025", 1, 12)


@pytest.mark.parametrize("edges_labels", [bands.FICO_BANDS, bands.BALANCE_BANDS, bands.AGE_BANDS,
                                          bands.TERM_BANDS, bands.SALES_BANDS, bands.ORIGINATION_AMOUNT_BANDS])
def test_bands_at_edges(spark, edges_labels):
    edges, labels = edges_labels
    values = [None]
    expected = [None]
    for i, edge in enumerate(edges):
        values += [float(edge) - 0.5, float(edge)]
        expected += [labels[i], labels[i + 1]]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = [r[0] for r in df.select(bands.bucketize(F.col("v"), edges, labels)).collect()]
    assert got == expected


def test_term_months_exact_at_edges(spark, scratch):
    loans = [("a", "m", ts("2024-01-01 00:00:00"), "bi-weekly", 26, 25000),
             ("b", "m", ts("2024-01-01 00:00:00"), "weekly", 39, 24999.99),
             ("c", "m", ts("2024-01-01 00:00:00"), "Weekly", 39, None)]
    folder = write_sources(spark, scratch, {"loans": loans, "loan_referential": [("a", "x", 1), ("a", "y", 0)]})
    rows = {r["driven_ubl_guid"]: r for r in jobs.loan_term_profile(spark, folder).collect()}
    assert rows["a"]["term_months"] == 12.0 and rows["a"]["term_bucket"] == "12-18 months"
    assert rows["a"]["origination_amount_bucket"] == "$25K-$50k" and rows["a"]["client_type"] == "Existing"
    assert rows["b"]["term_bucket"] == "9-12 months" and rows["b"]["client_type"] == "New"
    assert rows["c"]["term_months"] is None and rows["c"]["term_bucket"] is None
    assert rows["c"]["origination_amount_bucket"] is None


def test_json_fields(spark, scratch):
    adjudications = [("m1", ts("2024-01-01 00:00:00"), 5, '{"merchant.average_monthly_sales": 49999.5}'),
                     ("m2", ts("2024-01-01 00:00:00"), 5, '{"merchant.average_monthly_sales": "72000"}'),
                     ("m3", ts("2024-01-01 00:00:00"), 5, '{"merchant": {"average_monthly_sales": 5}}'),
                     ("m4", ts("2024-01-01 00:00:00"), 5, '{"merchant.average_monthly_sales": 1'),
                     ("m5", ts("2024-01-01 00:00:00"), 3, '{"merchant.average_monthly_sales": 9}')]
    merchants = [("m1", "Retail", '{"legal_business_address": [{"province": " QC"}, {"province": "ON"}]}'),
                 ("m2", None, '{"legal_business_address": []}'),
                 ("m3", "x", '{"mailing_address": [{"province": "BC"}]}'),
                 ("m4", "x", "{not json")]
    folder = write_sources(spark, scratch, {"adjudications": adjudications, "merchants": merchants})
    sales = {r["merchant_guid"]: r["avg_monthly_sales"] for r in jobs.merchant_monthly_sales(spark, folder).collect()}
    assert sales == {"m1": 50000, "m2": 72000, "m3": None, "m4": None}
    province = {r["guid"]: r["province"] for r in jobs.merchant_province(spark, folder).collect()}
    assert province == {"m1": " QC", "m2": None, "m3": None, "m4": None}


def test_episode_durations(spark):
    from bouncebook.plans.episodes import episode_durations

    schema = ("loan_id STRING, ario_transaction_id STRING, tk_transaction_id STRING, posted_date DATE, "
              "amount DECIMAL(28,2), platform_resolved BOOLEAN, description STRING, resolved_date TIMESTAMP_NTZ, "
              "is_first_nsf BOOLEAN, nsf_source STRING")
    rows = [
        ("L", None, "t1", d("2024-01-02"), 10, True, None, None, True, "Turnkey"),
        ("L", None, "t2", d("2024-01-02"), 20, False, None, None, True, "Turnkey"),
        ("L", None, "t3", d("2024-01-09"), 30, True, None, None, False, "Turnkey"),
        ("L", None, "t4", d("2024-02-01"), 40, False, None, None, True, "Turnkey"),
        (None, "a1", None, d("2024-03-01"), 5, True, None, None, True, "Ario"),
        ("M", None, "t5", d("2024-01-01"), 7, False, None, None, False, "Turnkey"),
    ]
    got = {(r["loan_id"], r["episode_start"].isoformat()): (
        r["next_episode_start"] and r["next_episode_start"].isoformat(), r["episode_days"], r["nsf_count"],
        float(r["nsf_amount"]), r["cured_count"]) for r in episode_durations(frame(spark, rows, schema)).collect()}
    assert got == {
        ("L", "2024-01-02"): ("2024-02-01", 30, 3, 60.0, 2),
        ("L", "2024-02-01"): (None, None, 1, 40.0, 0),
        (None, "2024-03-01"): (None, None, 1, 5.0, 1),
    }
