"""Run one job from the command line.

    python -m tallystar <job> <tables_dir> [--output PATH] [--show N]

<job> is any function of ``tallystar.plans.jobs`` taking (spark, tables_dir). The result
is written as Parquet to --output, or its first rows are printed with --show.
"""

from __future__ import annotations

import argparse
import inspect

from tallystar.plans import jobs
from tallystar.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tallystar-{args.job}")
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
