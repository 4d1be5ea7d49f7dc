"""Command-line runner: ``python -m lakeworks <job> <data_dir> [--rows N] [--out PATH]``.

Runs one job over the tables in ``data_dir`` and prints its first rows, or
writes the whole result as Parquet to ``--out``.  ``--list`` prints the jobs."""

from __future__ import annotations

import argparse
import sys

from lakeworks.plans import (bots, churn_data, churn_models, drivers, evaluation, houses, local_scoring,
                             movies, quality, rates, retail, streams, taxi)
from lakeworks.session import build_session

MODULES = [taxi, streams, rates, quality, retail, movies, churn_data, churn_models, evaluation,
           bots, drivers, houses, local_scoring]


def jobs() -> dict:
    """Job name -> function, from every ``run_<name>`` in the plans."""
    found = {}
    for module in MODULES:
        for attr, fn in vars(module).items():
            if attr.startswith("run_") and callable(fn):
                found[attr[4:]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeworks", description="Run one lakeworks job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(table))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = build_session(args.master)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
