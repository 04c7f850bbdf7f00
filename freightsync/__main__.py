"""Command line: run a replication pass or write any job's result.

    python -m freightsync replicate --sources /data/ops --replica /data/replica --pass-id 2027-01-10
    python -m freightsync job air_export_awb_backlog --sources /data/ops --out /data/reports/awb

`replicate` prints the per-target audit; `job` writes the named job's result
as Parquet.  The session's `spark.checkpoint.dir` must name a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from freightsync import jobs
from freightsync.plans.replicate import CORE_LOADS, replicate
from freightsync.plans.specs import ALL_LOADS
from freightsync.sources.stores import ParquetSources, ReplicaStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="freightsync")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("replicate", help="one replication pass over every load group")
    rep.add_argument("--sources", required=True)
    rep.add_argument("--replica", required=True)
    rep.add_argument("--batch-size", type=int, default=None, help="rows per header batch; default: each load's own")
    rep.add_argument("--backlog", action="store_true", help="no batch limit: load every new row")
    rep.add_argument("--pass-id", default=None, help="rerunning the same id resumes a stopped pass")
    rep.add_argument(
        "--loads",
        default=",".join(spec.name for spec in CORE_LOADS),
        help="comma-separated load groups to run, in order (default: %(default)s)",
    )
    job = sub.add_parser("job", help="write the result of one job")
    job.add_argument("name")
    job.add_argument("--sources", required=True)
    job.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"freightsync-{args.command}").getOrCreate()
    if args.command == "replicate":
        kwargs = {}
        if args.backlog:
            kwargs["batch_size"] = None
        elif args.batch_size is not None:
            kwargs["batch_size"] = args.batch_size
        by_name = {spec.name: spec for spec in ALL_LOADS}
        names = [n.strip() for n in args.loads.split(",") if n.strip()]
        unknown = [n for n in names if n not in by_name]
        if unknown:
            parser.error(f"unknown load groups: {', '.join(unknown)}; known: {', '.join(by_name)}")
        audit = replicate(
            spark,
            ParquetSources(spark, args.sources),
            ReplicaStore(spark, args.replica),
            [by_name[n] for n in names],
            pass_id=args.pass_id,
            **kwargs,
        )
        audit.show(truncate=False)
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name!r}")
        fn(spark, args.sources).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
