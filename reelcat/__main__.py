"""Run one job from the command line.

    python -m reelcat JOB SNAPSHOT_FOLDER [--output PATH] [--show N]

Without ``--output`` the first rows are printed; with it the result is written
as Parquet to a new folder at PATH.  Session settings (master, checkpoint
folder, warehouse) come from ``spark-submit`` or the Spark defaults.
"""

from __future__ import annotations

import argparse
import inspect

from reelcat import jobs
from reelcat.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m reelcat", description="Run one catalogue job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("snapshot", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = build_session()
    result = registry[args.job](spark, args.snapshot)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
