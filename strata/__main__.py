"""Command line: list the jobs, run one, or run the full refresh.

    python -m strata list
    python -m strata run JOB --tables FOLDER [--show 20] [--output PATH]
    python -m strata refresh --tables FOLDER --namespace spark_catalog.refinery [--at ISO-TIME] [--format parquet]
                             [--log-table spark_catalog.refinery.refresh_log]

The Spark session comes from the environment (spark-submit, cluster defaults).
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the source tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", help="write the result to this Parquet folder instead of printing it")
    refresh = sub.add_parser("refresh", help="build and write bronze, silver, summary and features")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--namespace", required=True)
    refresh.add_argument("--at", help="run time, ISO 8601 with offset; default now")
    refresh.add_argument("--format", default="parquet")
    refresh.add_argument("--log-table", help="append each run's audit rows to this table")
    args = parser.parse_args(argv)

    from strata.plans.registry import JOBS

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "run":
        df = JOBS[args.job](spark, args.tables)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    else:
        from strata.plans.refresh import Refinery, run_pipeline
        from strata.sources.paths import read_source

        at = datetime.fromisoformat(args.at) if args.at else datetime.now().astimezone()
        run_pipeline(spark, read_source(spark, args.tables, "flower_readings"),
                     Refinery(args.namespace, at, args.format), log_table=args.log_table).show(truncate=False)


if __name__ == "__main__":
    main()
