"""Every job equals its independent DuckDB reference query on the test tables.

The reference SQL uses plain range joins, QUALIFY filters and row-by-day
inequality joins, so it checks the Spark rewrites (bucketed range joins,
segmented windows, histogram curves) rather than repeating them.
"""

import pytest

from bouncebook import jobs
from bouncebook.plans.reference_sql import REFERENCE_SQL
from compare import data_dir, diff, duckdb_rows

CHECKED = sorted(name for name in REFERENCE_SQL if hasattr(jobs, name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference(spark, name, scale):
    source_dir = data_dir(scale)
    df = getattr(jobs, name)(spark, source_dir)
    columns, expected = duckdb_rows(REFERENCE_SQL[name], source_dir)
    assert df.columns == columns
    problems = diff([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
