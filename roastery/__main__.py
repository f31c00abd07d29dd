"""Command line: run a build, a daily run, a snapshot run or the checks.

    python -m roastery build     --root LANDING --warehouse WAREHOUSE
    python -m roastery run       --root LANDING --warehouse WAREHOUSE --day 61
    python -m roastery snapshot  --root LANDING --warehouse WAREHOUSE [--day 61]
    python -m roastery checks    --root LANDING
    python -m roastery freshness --root LANDING [--now "2029-12-30 00:00:00"]

Without ``--master`` the session comes from ``spark-submit`` (or a local one
when run directly).  Node results or check reports are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roastery import jobs
from roastery.plans import build, quality
from roastery.plans.shop import Shop
from roastery.session import configure, local_session
from roastery.sources.storage import Warehouse


def _session(master: str | None) -> SparkSession:
    if master and master.startswith("local"):
        cores = master[len("local["):-1] if master.startswith("local[") else "*"
        return local_session(cores=cores)
    builder = SparkSession.builder.appName("roastery")
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roastery", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["build", "run", "snapshot", "checks", "freshness"])
    parser.add_argument("--root", required=True, help="landing folder with <table>.parquet per source")
    parser.add_argument("--warehouse", help="folder of published tables")
    parser.add_argument("--day", type=int, help="landing day of a daily or snapshot run")
    parser.add_argument("--now", default=jobs.FRESHNESS_CLOCK, help="UTC clock for freshness")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--threads", type=int, default=build.THREADS)
    args = parser.parse_args(argv)

    spark = _session(args.master)
    if args.command in ("build", "run", "snapshot") and not args.warehouse:
        parser.error(f"{args.command} needs --warehouse")
    warehouse = Warehouse(spark, args.warehouse) if args.warehouse else None
    if args.command == "build":
        result = build.full_build(spark, args.root, warehouse, threads=args.threads, land=True)
    elif args.command == "run":
        if args.day is None:
            parser.error("run needs --day")
        result = build.incremental_run(spark, args.root, warehouse, args.day, threads=args.threads)
    elif args.command == "snapshot":
        result = build.snapshot_run(spark, args.root, warehouse, args.day)
    elif args.command == "checks":
        result = quality.check_suite(Shop(spark, args.root))
    else:
        result = jobs.source_freshness(spark, args.root, args.now)
    rows = result.collect()
    for row in rows:
        print("\t".join("" if v is None else str(v) for v in row))
    if args.command == "checks":
        return 1 if any(r["status"] == "fail" for r in rows) else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
