"""Run a job from the command line.

    python -m marquee list
    python -m marquee run top_genres_by_platform /data/catalogs --show 20
    python -m marquee run platform_summary /data/catalogs --out /data/reports/summary --format json

The session comes from ``spark-submit`` or a local default; storing jobs write below the folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marquee.jobs import all_jobs
from marquee.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description="Catalog analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a table folder")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet for each input table")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--target", help="folder, or view name, where a storing job keeps its own output")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job: {args.job}", file=sys.stderr)
        return 2
    if args.target and "target" not in inspect.signature(jobs[args.job]).parameters:
        print(f"{args.job} stores nothing of its own", file=sys.stderr)
        return 2
    spark = configure(SparkSession.builder.appName(f"marquee-{args.job}")).getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **({"target": args.target} if args.target else {}))
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
