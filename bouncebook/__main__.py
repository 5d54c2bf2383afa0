"""Command line: ``python -m bouncebook <command> --sources DIR --target DIR``.

Commands:
  refresh      rebuild the report from all sources, store it and publish the view
  incremental  bring the stored (bucketed) report up to date, recomputing changed loans only
  job NAME     run one job of ``bouncebook.jobs`` and write its result as Parquet to --target

Run it with ``spark-submit`` so the cluster's settings (including
``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bouncebook")
    parser.add_argument("command", choices=["refresh", "incremental", "job"])
    parser.add_argument("name", nargs="?", help="job name for the 'job' command")
    parser.add_argument("--sources", required=True, help="folder holding <table>.parquet for every source")
    parser.add_argument("--target", required=True, help="folder for the stored report or job output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bouncebook-{args.command}").getOrCreate()
    if args.command == "refresh":
        from bouncebook.jobs import CONFIG
        from bouncebook.plans.refresh import run_report

        print(run_report(spark, args.sources, args.target, CONFIG))
    elif args.command == "incremental":
        from bouncebook.jobs import CONFIG
        from bouncebook.plans.incremental import IncrementalReport

        print(IncrementalReport(spark, args.target).refresh(args.sources, CONFIG))
    else:
        from bouncebook import jobs

        if not args.name or not hasattr(jobs, args.name):
            parser.error("give the name of a job in bouncebook.jobs")
        getattr(jobs, args.name)(spark, args.sources).write.mode("errorifexists").parquet(args.target)


if __name__ == "__main__":
    main()
