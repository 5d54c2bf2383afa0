"""The command line runs jobs and refreshes against a source folder."""

from bouncebook.__main__ import main
from bouncebook import jobs
from compare import data_dir, diff


def test_job_command_writes_the_job_result(spark, scratch):
    source_dir = data_dir("sf0.001")
    main(["job", "weekly_nsf_amount_rate", "--sources", source_dir, "--target", f"{scratch}/weekly"])
    written = [tuple(r) for r in spark.read.parquet(f"{scratch}/weekly").collect()]
    assert not diff(written, [tuple(r) for r in jobs.weekly_nsf_amount_rate(spark, source_dir).collect()])
