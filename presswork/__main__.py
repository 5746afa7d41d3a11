"""Command line: run one job over an export folder and write or show its result.

    python -m presswork list
    python -m presswork top_author_per_desk --data /data/export --show 20
    python -m presswork load_monthly_batch --data /data/export --warehouse /shared/wh --out /shared/out/increment

The session is created with ``presswork.session.build_session``; pass Spark
settings with ``--conf key=value`` (for example the shared
``spark.checkpoint.dir`` on a cluster).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from presswork import jobs
from presswork.session import build_session


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
            and not name.startswith("_") and name not in ("wh", "warehouse")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="presswork", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--data", help="folder with the exported tables")
    parser.add_argument("--warehouse", help="warehouse folder for jobs that write")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data:
        parser.error(f"unknown job {args.job!r} or missing --data; try 'list'")
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, **conf)
    fn = available[args.job]
    kwargs = {"warehouse_dir": args.warehouse} if args.warehouse and "warehouse_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
