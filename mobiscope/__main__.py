"""Command line: run one job or report over a folder of input tables.

    python -m mobiscope list
    python -m mobiscope run attractiveness_index --tables /data/week --out /data/out/index [--master local[8]]
    python -m mobiscope publish --tables /data/week --out /data/published [--master local[8]]
    python -m mobiscope run home_work_flows --tables /data/week --out /data/out/flows \
        --locations /data/published/mobility/subscriber_location

``run`` writes the result as Parquet to ``--out`` (replacing it). Jobs that
publish tables themselves (the ``*_job`` and streaming entries) write under
the session's shared checkpoint folder as well.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mobiscope.catalog import JOBS
from mobiscope.plans.publish import publish_week
from mobiscope.session import build_session
from mobiscope.schemas import SUBSCRIBER_LOCATION
from mobiscope.sources.tables import read_layer


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mobiscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs and reports")
    run = sub.add_parser("run", help="run one job or report")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    run.add_argument(
        "--locations",
        default=None,
        help="published location table to start location-based reports from, instead of the raw pings",
    )
    pub = sub.add_parser("publish", help="publish typed pings, mobility tables and coverage tables")
    pub.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    pub.add_argument("--out", required=True, help="folder to publish the tables under")
    pub.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    for command in (run, pub):
        command.add_argument(
            "--shuffle-partitions",
            type=int,
            default=200,
            help="partitions of each shuffle, about one per 128 MB of pings; small ones are merged at run time",
        )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master, **{"spark.sql.shuffle.partitions": str(args.shuffle_partitions)})
    if args.command == "publish":
        for name, path in publish_week(spark, args.tables, args.out).items():
            print(f"{name:22s} {path}")
        return 0
    job = JOBS[args.name]
    kwargs = {}
    if args.locations:
        if "locations" not in inspect.signature(job).parameters:
            parser.error(f"{args.name} does not start from hourly locations")
        kwargs["locations"] = read_layer(spark, args.locations, SUBSCRIBER_LOCATION)
    job(spark, args.tables, **kwargs).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
