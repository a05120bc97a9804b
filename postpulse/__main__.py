"""Command line: run one job by name over a folder of tables.

    python -m postpulse JOB --tables DIR [--param NAME=VALUE ...] [--output DIR] [--format parquet|json|csv] [--show N]

    python -m postpulse JOB --follow LANDING_DIR --tables DIR --output DIR --checkpoint DIR [--param NAME=VALUE ...]

The second form runs a stream over the files that arrive in a folder, until it is
stopped. Without ``--output`` the first rows are printed; with it the result is written
there. Parameters are passed to the job as keyword arguments of
the types that it declares. ``python -m postpulse --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import typing

from postpulse.registry import JOBS
from postpulse.streaming.continuous import STREAMS


def parameter(job, name: str, text: str):
    """``text`` as the type that ``job`` declares for its parameter ``name``."""
    kinds = typing.get_type_hints(job).get(name, str)
    for kind in typing.get_args(kinds) or (kinds,):
        if kind in (int, float):
            return kind(text)
        if kind is bool:
            return text.lower() in ("true", "1", "yes")
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postpulse", description="Run a sentiment or trend job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--follow", metavar="DIR", help="run as a stream over files arriving here")
    parser.add_argument("--checkpoint", help="folder that a restarted stream goes on from")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        print(f"with --follow: {', '.join(sorted(STREAMS))}")
        return 0
    known = STREAMS if args.follow else JOBS
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables:
        parser.error("--tables is required")
    if args.follow and not (args.output and args.checkpoint):
        parser.error("--follow needs --output and --checkpoint")

    from postpulse.session import build_session

    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = parameter(known[args.job], name, value)
    spark = build_session(f"postpulse-{args.job}", args.master)
    if args.follow:
        query = STREAMS[args.job](
            spark, args.follow, args.tables, args.output, args.checkpoint, **params
        )
        query.awaitTermination()
        return 0
    result = JOBS[args.job](spark, args.tables, **params)
    if args.output:
        writer = result.write.mode(args.mode)
        if args.format == "csv":
            from postpulse.sources.collections import write_csv

            write_csv(result, args.output, mode=args.mode)
        else:
            writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
