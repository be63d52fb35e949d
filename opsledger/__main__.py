"""Run one job from the command line.

    python -m opsledger <job> <input folder> [--out <folder>] [--show N]

Under spark-submit, ship the package with --py-files and submit a two-line script that
calls `opsledger.__main__.main()`. The job's result is written as Parquet to --out (a new
folder) or shown.
"""

from __future__ import annotations

import argparse
import inspect

from opsledger.jobs import cafes, car_sales, streams, timeline, workforce
from opsledger.session import build_session


def available_jobs() -> dict:
    return {name: fn for module in (car_sales, cafes, workforce, timeline, streams)
            for name, fn in inspect.getmembers(module, inspect.isfunction)
            if fn.__module__ == module.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="opsledger", description="Run one opsledger job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"opsledger-{args.job}")
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
