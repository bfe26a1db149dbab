"""Command line: run a job over a data folder and write its result.

    python -m tachyard list
    python -m tachyard run overspeed_alerts /data/fleet /data/out/alerts [--format parquet]

Batch jobs are lazy until the write; streaming jobs run to the end of the
available input first.  The write is a normal Spark write, so a failed run
leaves no committed output.
"""

from __future__ import annotations

import argparse
import sys

from tachyard.plans import alerts, dashboard, lateness, readings, streams

MODULES = (readings, alerts, dashboard, lateness, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (not name.startswith("_") and callable(fn)
                    and getattr(fn, "__module__", "") == module.__name__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tachyard")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m tachyard list'", file=sys.stderr)
        return 2
    from tachyard.session import build_session

    spark = build_session(f"tachyard-{args.job}", master=args.master)
    result = table[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
