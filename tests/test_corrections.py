"""Hand-worked cases of values that are easily read wrongly. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bouncebook.functions.documents import monthly_sales
from bouncebook.plans.incremental import row_hash
from bouncebook.plans.report import ReportPipeline
from bouncebook.sources import store
from bouncebook.sources.tables import load_sources
from builders import d, frame, write_sources


def test_client_without_known_loan_is_new(spark, scratch):
    folder = write_sources(spark, scratch, {"loan_referential": [("old", "low", 1), ("fresh", "low", 0)]})
    rows = frame(spark, [(loan, d("2024-02-01")) for loan in ("old", "fresh", "unknown", None)], "loan_id STRING, posted_date DATE")
    out = ReportPipeline(load_sources(spark, folder)).enrich(rows, snapshots=False, portfolio=False)
    assert {r["loan_id"]: r["client_type"] for r in out.collect()} == {"old": "Existing", "fresh": "New", "unknown": "New", None: "New"}


@pytest.mark.parametrize("value, expected", [("true", None), ("49999.4999999", 49999), ("49999.5", 50000), ('"1200"', 1200), ("-2.5", -3), ('"many"', None), ("null", None)])
def test_monthly_sales_is_rounded_once_and_numeric(spark, value, expected):
    row = spark.createDataFrame([('{"merchant.average_monthly_sales": %s}' % value,)], "context STRING")
    assert row.select(monthly_sales(F.col("context"))).first()[0] == expected


def test_row_hash_sees_a_value_move_to_the_next_column(spark):
    rows = frame(spark, [(None, "x"), ("x", None)], "a STRING, b STRING")
    assert rows.select(row_hash(rows)).distinct().count() == 2


def test_only_a_missing_path_counts_as_nothing_stored(spark, scratch):
    assert store.read_if_present(spark, "a INT", f"{scratch}/none") is None
    with pytest.raises(Exception, match="no-such-scheme"):
        store.read_if_present(spark, "a INT", "no-such-scheme://host/table")


def test_report_rows_are_shuffled_once_for_all_attributes(spark):
    """Snapshots and loan attributes meet the rows in one partitioning by loan."""
    from bouncebook.plans.attributes import with_snapshots
    from bouncebook.sources.schemas import SOURCE_SCHEMAS

    rows = spark.createDataFrame([("a", dt.date(2024, 5, 1), 1), ("a", dt.date(2024, 5, 1), 1), (None, dt.date(2024, 5, 1), 2)], "loan_id STRING, posted_date DATE, n INT")
    found = with_snapshots(rows, spark.createDataFrame([], SOURCE_SCHEMAS["loan_snapshots"]))
    assert sorted((r["n"], r["dpd"], r["fico_bucket"]) for r in found.collect()) == [(1, None, None), (1, None, None), (2, None, None)]
    loans = rows.select("loan_id").distinct().hint("merge")
    plan = found.join(loans, "loan_id", "left")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 2  # the rows with their versions, and the days to look up
