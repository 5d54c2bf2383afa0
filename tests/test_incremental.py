"""Incremental refresh equals a full rebuild over the current sources.

The earlier sources are cut from the test tables by Spark in the test: rows
created or posted after a cut-off day arrive only in the later sources.
"""

import pytest
from pyspark.sql import functions as F

from builders import ts, write_sources
from bouncebook.plans import incremental
from bouncebook.plans.incremental import IncrementalReport
from bouncebook.plans.reference_sql import REFERENCE_SQL
from bouncebook.sources import store
from compare import SOURCE_TABLES, data_dir, diff, duckdb_rows

CUT = "2024-11-01 00:00:00"
# The column that says when a row of each table arrived, for cutting earlier sources.
ARRIVAL = {"ledger": "posted_at", "charges_a": "created_at", "charges_b": "created_at",
           "charge_details_b": "updated_date", "loan_snapshots": "dbt_updated_at"}


def _earlier_sources(spark, source_dir, folder):
    for table in SOURCE_TABLES:
        df = spark.read.parquet(f"{source_dir}/{table}.parquet")
        if table in ARRIVAL:
            df = df.where(F.col(ARRIVAL[table]).isNull() | (F.col(ARRIVAL[table]) < F.lit(CUT).cast("timestamp_ntz")))
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_refresh_equals_full_rebuild(spark, scratch, scale):
    source_dir = data_dir(scale)
    earlier = _earlier_sources(spark, source_dir, f"{scratch}/earlier")
    report = IncrementalReport(spark, f"{scratch}/store")
    first = report.refresh(earlier)
    assert not diff([tuple(r) for r in report.read().collect()],
                    duckdb_rows(REFERENCE_SQL["nsf_report_refresh"], earlier)[1])
    second = report.refresh(source_dir)
    expected = duckdb_rows(REFERENCE_SQL["nsf_report_refresh"], source_dir)[1]
    assert second == first + 1
    assert not diff([tuple(r) for r in report.read().collect()], expected)
    # Nothing new: the report stays the same.
    report.refresh(source_dir)
    assert not diff([tuple(r) for r in report.read().collect()], expected)


@pytest.mark.parametrize("few", [0, 500_000])
def test_changed_loans_get_new_rows_however_many_they_are(spark, scratch, monkeypatch, few):
    """Postings of a named loan and of none arrive later; all are made up for the test."""
    monkeypatch.setattr(incremental, "FEW_KEYS", few)
    monkeypatch.setattr(store, "FEW_KEYS", few)
    posting = lambda loan, day, amount: (f"m{loan}{day}", loan, None, "a", None, "Principal Paid", "normal_payments", amount, ts(f"2024-05-{day:02} 10:00:00"))
    old = [posting(loan, 1, 10) for loan in ("a", "b", None)]
    new = [*old, posting("a", 2, 5), posting(None, 1, 7), posting("c", 3, 1)]
    report = IncrementalReport(spark, f"{scratch}/store")
    read = lambda: sorted(((r["loan_id"], r["posted_date"].day, int(r["amount"])) for r in report.read().collect()), key=str)
    report.refresh(write_sources(spark, f"{scratch}/old", {"ledger": old}))
    assert read() == [("a", 1, 10), ("b", 1, 10), (None, 1, 10)]
    for again in range(2):
        batch = report.refresh(write_sources(spark, f"{scratch}/new{again}", {"ledger": new}))
        assert read() == [("a", 1, 10), ("a", 2, 5), ("b", 1, 10), ("c", 3, 1), (None, 1, 17)]
        written = spark.read.parquet(f"{report.table.root}/changes/b{batch:012d}/rows")
        assert {r["loan_id"] for r in written.collect()} == (set() if again else {"a", "c", None})


def test_the_first_build_sums_the_ledger_without_looking_up_loans(spark, scratch, monkeypatch):
    scopes = []
    build = incremental.ReportPipeline
    monkeypatch.setattr(incremental, "ReportPipeline", lambda *args, **kwargs: scopes.append(kwargs.get("only_loans")) or build(*args, **kwargs))
    IncrementalReport(spark, f"{scratch}/store").refresh(write_sources(spark, f"{scratch}/empty", {}))
    assert scopes == [None]
