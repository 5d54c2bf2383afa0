"""Streaming jobs over source files that arrive in several parts and out of order.

The input parts are cut from the test tables; a restart adds more parts and
must neither lose nor duplicate rows.  Once every part has arrived the result
equals the batch job over the whole tables.
"""

import pytest
from pyspark.sql import functions as F

from bouncebook import jobs
from bouncebook.plans import nsf_events
from bouncebook.plans.reference_sql import REFERENCE_SQL
from bouncebook.sources.schemas import SOURCE_SCHEMAS
from bouncebook.streaming import episode_flags, streams
from compare import data_dir, diff, duckdb_rows

PARTS = 4


def _split(spark, scratch, name, source_dir, order_col):
    """Write ``name`` as PARTS files: rows in reverse time order, so late rows come first."""
    rows = spark.read.parquet(f"{source_dir}/{name}.parquet")
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS))
    folders = []
    for i in reversed(range(PARTS)):
        folder = f"{scratch}/parts/{name}/{i}"
        rows.where(part == i).orderBy(F.col(order_col).desc()).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _feed(spark, folders, target):
    for folder in folders:
        spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(target)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_platform_streams_equal_batch_jobs(spark, scratch, scale):
    source_dir = data_dir(scale)
    parts = {
        "charges_a": _split(spark, scratch, "charges_a", source_dir, "created_at"),
        "charges_b": _split(spark, scratch, "charges_b", source_dir, "created_at"),
        "charge_details_b": _split(spark, scratch, "charge_details_b", source_dir, "updated_date"),
        "ledger": _split(spark, scratch, "ledger", source_dir, "posted_at"),
    }
    live = {name: f"{scratch}/live/{name}" for name in parts}
    settings_a = streams.StreamSettings(f"{scratch}/stream_a", max_files_per_trigger=1)
    settings_b = streams.StreamSettings(f"{scratch}/stream_b", max_files_per_trigger=1)
    for round_parts in (slice(0, 2), slice(2, PARTS)):
        for name, folders in parts.items():
            _feed(spark, folders[round_parts], live[name])
        result_a = streams.stream_platform_a_nsfs(spark, live["charges_a"], live["ledger"], settings_a)
        result_b = streams.stream_platform_b_nsfs(spark, live["charges_b"], live["charge_details_b"],
                                                  live["ledger"], settings_b)
    expected_a = duckdb_rows(REFERENCE_SQL["platform_a_nsfs"], source_dir)[1]
    expected_b = duckdb_rows(REFERENCE_SQL["platform_b_nsfs"], source_dir)[1]
    assert not diff([tuple(r) for r in result_a.collect()], expected_a)
    assert not diff([tuple(r) for r in result_b.collect()], expected_b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("late", ["loan_snapshots", "charge_details_b", "ledger"])
def test_flag_stream_equals_batch_job_in_any_order(spark, scratch, scale, late):
    """One source is split over a restart, another arrives as a whole only after it."""
    source_dir = data_dir(scale)
    names = ["charges_a", "charges_b", "charge_details_b", "ledger", "loan_snapshots"]
    live = {name: f"{scratch}/live/{name}" for name in names}
    split = _split(spark, scratch, "charges_b", source_dir, "created_at")
    for name in names:
        spark.read.parquet(f"{source_dir}/{name}.parquet").limit(0).write.parquet(live[name])
        if name not in ("charges_b", late):
            _feed(spark, [f"{source_dir}/{name}.parquet"], live[name])
    _feed(spark, split[:2], live["charges_b"])
    settings = streams.StreamSettings(f"{scratch}/flags")
    early = episode_flags.stream_flagged_nsfs(spark, live, settings).collect()
    _feed(spark, split[2:], live["charges_b"])
    _feed(spark, [f"{source_dir}/{late}.parquet"], live[late])
    result = episode_flags.stream_flagged_nsfs(spark, live, settings).collect()
    expected = duckdb_rows(REFERENCE_SQL["flagged_nsfs"], source_dir)[1]
    assert diff([tuple(r) for r in early], expected)
    assert not diff([tuple(r) for r in result], expected)


@pytest.mark.parametrize("first", ["ledger", "charges"])
def test_platform_streams_start_with_any_source(spark, scratch, first):
    source_dir = data_dir("sf0.001")
    names = ["charge_details_b", "charges_a", "charges_b", "ledger"]
    live = {name: f"{scratch}/live/{name}" for name in names}
    for name in names:  # a stream needs its folder, but not yet any row
        spark.read.parquet(f"{source_dir}/{name}.parquet").limit(0).write.parquet(live[name])
    settings_a, settings_b = (streams.StreamSettings(f"{scratch}/stream_{x}") for x in "ab")
    for name in sorted(names, key=lambda n: (n == "ledger") != (first == "ledger")):
        _feed(spark, [f"{source_dir}/{name}.parquet"], live[name])
        result_a = streams.stream_platform_a_nsfs(spark, live["charges_a"], live["ledger"], settings_a)
        result_b = streams.stream_platform_b_nsfs(spark, live["charges_b"], live["charge_details_b"],
                                                  live["ledger"], settings_b)
    for result, name in ((result_a, "platform_a_nsfs"), (result_b, "platform_b_nsfs")):
        assert not diff([tuple(r) for r in result.collect()], duckdb_rows(REFERENCE_SQL[name], source_dir)[1])


def test_ledger_streams_fold_late_rows(spark, scratch):
    source_dir = data_dir("sf0.01")
    folders = _split(spark, scratch, "ledger", source_dir, "posted_at")
    live = f"{scratch}/live/ledger"
    daily = streams.StreamSettings(f"{scratch}/daily", max_files_per_trigger=1)
    weekly = streams.StreamSettings(f"{scratch}/weekly", max_files_per_trigger=1)
    for folder in folders:
        _feed(spark, [folder], live)
        payments = streams.stream_daily_loan_payments(spark, live, daily)
        totals = streams.stream_weekly_ledger_totals(spark, live, weekly)
    # Running again with nothing new changes nothing.
    again = streams.stream_daily_loan_payments(spark, live, daily)
    expected = duckdb_rows(REFERENCE_SQL["daily_loan_payments"], source_dir)[1]
    assert not diff([tuple(r) for r in payments.collect()], expected)
    assert not diff([tuple(r) for r in again.collect()], expected)
    assert not diff([tuple(r) for r in totals.collect()],
                    duckdb_rows(REFERENCE_SQL["streaming_weekly_ledger_totals"], source_dir)[1])


def test_streaming_jobs_on_whole_tables(spark):
    source_dir = data_dir("sf0.001")
    for name in ("streaming_platform_a_nsfs", "streaming_platform_b_nsfs", "streaming_daily_loan_payments",
                 "streaming_weekly_ledger_totals"):
        got = [tuple(r) for r in getattr(jobs, name)(spark, source_dir).collect()]
        assert not diff(got, duckdb_rows(REFERENCE_SQL[name], source_dir)[1]), name


def test_streams_keep_only_what_bounces_need(spark):
    """A posting of neither platform's bounces is left out, and a platform B posting is reduced to its ids."""
    ledger = spark.createDataFrame([], SOURCE_SCHEMAS["ledger"]).union(spark.sql(
        "SELECT 'm', 'l', 'c', g, t, 'Principal Paid', 'normal_payments', 5.00BD, TIMESTAMP_NTZ'2024-05-01 00:00:00' FROM VALUES ('a1', 't1'), ('a2', NULL) AS v(g, t)"))
    assert [tuple(r) for r in nsf_events.platform_b_postings(ledger).collect()] == [("t1", "a1")]
