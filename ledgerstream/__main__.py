"""Command line: list the jobs, or run one over a folder of tables.

    python -m ledgerstream list
    python -m ledgerstream run <module>.<job> <tables_dir> [--out PATH] [--master URL]

Jobs are the public functions of the plan modules that take ``(spark, base)``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["payments", "topics", "ledger", "banking", "streaming"]


def jobs() -> dict[str, object]:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"ledgerstream.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "base"]:
                found[f"{name}.{attr}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m ledgerstream list'", file=sys.stderr)
        return 2
    from ledgerstream.session import build_session

    spark = build_session(app_name=f"ledgerstream {args.job}", master=args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
